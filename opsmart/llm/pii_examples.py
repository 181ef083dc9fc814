"""Synthetic annotated sentences for bootstrapping a span model when a corpus has no annotations yet.

Every value is generated from a mask, where # is a digit, N a digit from 2 to 9, % a hex digit and ~ a name.
"""

import json
import random
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from opsmart.sources.files import Folder
from opsmart.sources.scratch import shared_folder

ANNOTATED_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"

_NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "It was ",
    "see ",
    "as noted, ",
    "de la ",
    "und die ",
    "Here: ",
    "that is all.\n",
    "(",
)
_SUFFIXES = (
    "",
    ".",
    ", and so on",
    " for now.",
    " is the one",
    "\nThanks",
    ") or later",
    ". Next",
    " et le reste",
)
_NON_PII_PREFIXES = (
    "Order ",
    "order number ",
    "Invoice no. ",
    "SKU: ",
    "serial ",
    "tracking code ",
    "Ticket #",
    "part number ",
    "item ",
    "Ref: ",
    "timestamp ",
    "build ",
    "id=",
    "ISBN ",
    "total ",
)
_NAMES = (
    "anna",
    "li.wei",
    "j_smith",
    "omar99",
    "kim",
    "post",
    "maria.g",
    "webmail",
    "orchard",
    "tom-b",
)

# Per kind: context prefixes, masks that are always PII, and masks that are PII only after a context prefix.
_PII_TEMPLATES = {
    "email": (
        ("Email: ", "write to ", "contact ", "my e-mail is ", "Correo: "),
        (
            "~@~.org",
            "~é@~.fr",
            "ñ~@~.example.com",
            "~@mü~.de",
            "~ [at] ~ [dot] com",
            "~(at)~.net",
            "~ at ~ dot org",
            "~ @ ~.com",
        ),
        (),
    ),
    "ip": (
        ("IP ", "client address ", "logged in from ", "host: "),
        (
            "1##.##.#.1##",
            "##.1##.##.##",
            "1##[.]##[.]#[.]##",
            "2%%%:%%%::%%%:%%",
            "2%%%:%%%%:%%:%:%%%%:%%%:%%%%:%%%%",
        ),
        (),
    ),
    "card": (
        ("card number ", "Visa ", "paid by credit card ", "Kreditkarte: ", "tarjeta "),
        (
            "4### #### #### ####",
            "5###-####-####-####",
            "4###############",
            "4###.####.####.####",
            "37## ###### #####",
        ),
        (),
    ),
    "phone": (
        (
            "Call ",
            "Phone: ",
            "call me on ",
            "Tel. ",
            "my mobile is ",
            "Tél : ",
            "Telefon ",
            "fax ",
            "reach us at ",
        ),
        (
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
            "0N ## ## ## ##",
            "(0N#) #### ####",
            "0N# #### ####",
        ),
        (
            "N##N######",
            "N## N## ####",
            "0N########",
            "0N## #######",
            "0N#/#######",
            "###-###-####",
            "(###) ###-####",
        ),
    ),
    "ssn": (
        ("SSN: ", "social security number ", "my SSN is ", "taxpayer number "),
        ("1##-N#-###N", "4##-N#-###N", "5##-#N-N###"),
        ("2##N####N", "3## N# ###N"),
    ),
    "iban": (
        ("IBAN ", "bank account: ", "transfer it to ", "Konto "),
        (
            "DE00 #### #### #### #### ##",
            "GB00WEST##############",
            "FR00 #### #### #### #### #### ###",
            "ES00####################",
        ),
        (),
    ),
}

# Masks that are never PII, and ambiguous masks that are not PII when they follow a non-PII prefix.
_NON_PII_MASKS = (
    "#########",
    "N#########",
    "1#########",
    "0#########",
    "################",
    "#### #### #### ####",
    "###############",
    "0N.0N.20## 1#",
    "0N/1#/20##",
    "0N-0N-19##",
    "20##-0N-1# 1#:3#:0#",
    "1#:4#:2#",
    "0.0########",
    "3.#########",
    "$N## ### ####",
    "N## ## #### ## ###",
    "## N## ### #### ##",
    "978-0-###-#####-#",
    "A-N##-N##-####-X",
    "f%%N########%a",
    "%%:%%:%%:%%:%%:%%",
    "add::face 1",
    "~@#.##.#",
    "~@2x.png",
    "v1.#.#.##",
    "1.3.6.1.4.#.###",
    "3##.4##.#.##",
    "AB## #### #### ####",
    "XY##############",
    "000-##-####",
    "/~/N#########/",
    "~ at ~.com (dot)",
)
_AMBIGUOUS_MASKS = (
    "N##-N##-####",
    "N##N######",
    "0N########",
    "0N## #######",
    "1##-N#-###N",
    "2##N####N",
    "N## N## ####",
)
_VERSION_TEMPLATES = (
    ("version ", "release ", "Section ", "build "),
    ("#.#.#.#", "#.##.#.1##"),
)


@contextmanager
def made_up_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> Iterator[DataFrame]:
    """Yield a DataFrame of synthetic `text` and its PII `spans`, valid only inside the `with` block.

    Half of the rows are hard negatives with no spans.
    """
    rng = random.Random(seed)
    lines = (
        json.dumps(
            _generate_positive_example(rng) if i % 2 else _generate_hard_negative(rng)
        )
        for i in range(count)
    )
    with Folder(spark, shared_folder(spark)).temporary() as path:
        folder = Folder(spark, path)
        folder.write_text("examples.json", "\n".join(lines))
        yield spark.read.json(folder / "examples.json", ANNOTATED_SCHEMA)


def _generate_positive_example(rng: random.Random) -> dict:
    kind = rng.choice([*_PII_TEMPLATES, "phone"])
    prefixes, standalone_masks, contextual_masks = _PII_TEMPLATES[kind]
    mask = rng.choice(standalone_masks + contextual_masks)
    prefix = rng.choice(
        prefixes if mask in contextual_masks else prefixes + _NEUTRAL_PREFIXES
    )
    value = _with_check_digits(kind, _fill_mask(mask, rng))
    suffix = rng.choice(_SUFFIXES + ((" 12/27", " 123") if kind == "card" else ()))
    return {
        "text": prefix + value + suffix,
        "spans": [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}],
    }


def _generate_hard_negative(rng: random.Random) -> dict:
    templates = [
        (_NEUTRAL_PREFIXES * 2 + _NON_PII_PREFIXES, _NON_PII_MASKS),
        (_NON_PII_PREFIXES, _AMBIGUOUS_MASKS),
        _VERSION_TEMPLATES,
    ]
    [(prefixes, masks)] = rng.choices(templates, [14, 5, 1])
    return {
        "text": rng.choice(prefixes)
        + _fill_mask(rng.choice(masks), rng)
        + rng.choice(_SUFFIXES),
        "spans": [],
    }


def _fill_mask(mask: str, rng: random.Random) -> str:
    choices = {"#": "0123456789", "N": "23456789", "%": "0123456789abcdef", "~": _NAMES}
    return "".join(rng.choice(choices.get(char, char)) for char in mask)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        digits = [int(char) for char in reversed(value[:-1]) if char.isdigit()]
        return value[:-1] + str(
            -(
                sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
                + sum(digits[1::2])
            )
            % 10
        )
    if kind == "iban":
        number = int(
            "".join(str(int(char, 36)) for char in value[4:] + value[:4] if char != " ")
        )
        return f"{value[:2]}{98 - number % 97:02d}{value[4:]}"
    return value
