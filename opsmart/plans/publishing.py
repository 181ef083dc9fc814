"""Publish each report to its own folder, then write a manifest."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, substring_index

from opsmart.airline import reports as airline
from opsmart.bakery import reports as bakery
from opsmart.helpdesk import reports as helpdesk
from opsmart.hotel import reports as hotel
from opsmart.rental import reports as rental
from opsmart.repair import reports as repair
from opsmart.session import HASH_JOIN_SETTINGS, run_concurrently, with_defaults
from opsmart.sources.lake import Lake, Source, open_lake
from opsmart.sources.literals import create_literal_df
from opsmart.sources.versions import Version, output_folder

Report = Callable[[SparkSession, Source], DataFrame]

ROWS_TABLE = "rows"
REPORTS_BY_BUSINESS = {
    "bakery": bakery.REPORTS,
    "repair": repair.REPORTS,
    "rental": rental.REPORTS,
    "helpdesk": helpdesk.REPORTS,
    "airline": airline.REPORTS,
    "hotel": hotel.REPORTS,
}


def get_reports(businesses: Iterable[str]) -> dict[str, Report]:
    """Return the reports for `businesses`, keyed by published name."""
    if unknown := sorted(set(businesses) - REPORTS_BY_BUSINESS.keys()):
        raise ValueError(
            f"Unknown businesses {unknown}; choose from {sorted(REPORTS_BY_BUSINESS)}."
        )
    return {
        f"{name}_{report.__name__}": report
        for name in businesses
        for report in REPORTS_BY_BUSINESS[name]
    }


def store_reports(
    lake: Lake, reports: Mapping[str, Report], folder: str
) -> dict[str, Version]:
    """Write reports concurrently to subfolders named after them, skipping those already committed.

    Steps shared between reports are computed once, on first use by an uncommitted report.
    """

    def store_report(name: str) -> Version:
        version = lake.next_version(f"{folder}/{name}", name)
        if not version.committed:
            version.commit(results={ROWS_TABLE: reports[name](lake.spark, shared_lake)})
        return version

    with with_defaults(lake.spark, HASH_JOIN_SETTINGS), lake.sharing(
        folder
    ) as shared_lake:
        return dict(zip(reports, run_concurrently(lake.spark, store_report, reports)))


def summarize_reports(
    spark: SparkSession, versions: Mapping[str, Version], totals: Mapping[str, str]
) -> DataFrame:
    """Return each stored `report` with its `path`, `row_count` and the `total` of its column in `totals`.

    Metrics are computed from the written files, so they match what downstream readers will see.
    """
    report_dfs = (
        version.read(ROWS_TABLE).selectExpr(
            f"{index} AS number", f"{totals.get(name, 'NULL')} AS amount"
        )
        for index, (name, version) in enumerate(versions.items())
    )
    metrics = reduce(DataFrame.union, report_dfs).groupBy("number")
    metrics = metrics.agg(count("*").alias("row_count"), F.sum("amount").alias("total"))
    paths = [
        (index, name, version.path(ROWS_TABLE))
        for index, (name, version) in enumerate(versions.items())
    ]
    paths_df = create_literal_df(spark, paths, "number int, report string, path string")
    return (
        paths_df.join(metrics, "number", "left").drop("number").fillna({"row_count": 0})
    )


def publish_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    businesses: Iterable[str] = tuple(REPORTS_BY_BUSINESS),
) -> DataFrame:
    """Write every report for `businesses` in full and return a manifest of row counts.

    The manifest is written last, so its presence means that every report is complete. A restart reruns
    only the unfinished reports. Each combination of businesses has its own manifest.
    """
    lake = open_lake(spark, source)
    folder = output_folder(spark, output, "publish_reports")
    businesses = sorted(set(businesses))
    reports = get_reports(businesses)
    if not reports:
        raise ValueError("Name at least one business to publish.")
    suffixes = [] if len(businesses) == len(REPORTS_BY_BUSINESS) else businesses
    manifest = lake.next_version(
        "-".join([f"{folder}/manifest", *suffixes]), "publish_reports"
    )
    if not manifest.committed:
        summary_df = summarize_reports(
            spark, store_reports(lake, reports, folder), totals={}
        )
        business = substring_index("report", "_", 1).alias("business")
        manifest.commit(
            results={
                "reports": summary_df.select("report", business, "row_count", "path")
            }
        )
    return manifest.read("reports").drop("path")
