"""Sequential, pure-Python reference implementations of the order-dependent routines."""

from collections import Counter
from decimal import ROUND_DOWN, Decimal


def calls_in_order(tables, *kinds):
    requests_by_seq = {
        request["seq"]: request
        for request in tables["requests"]
        if request["kind"] in kinds
    }
    return [requests_by_seq[seq] for seq in sorted(requests_by_seq)]


def spend(balance, charges):
    """Apply charges in order, yielding whether each was paid and the remaining balance."""
    for charge in charges:
        paid = None not in (balance, charge) and charge <= balance
        balance = balance - charge if paid else balance
        yield paid, balance


def simulate_slot_admission(release_seqs, requests, capacity):
    """Yield whether each `(seq, release_seq)` request is admitted.

    `release_seqs` gives the sequence numbers after which the initially occupied slots are released.
    """
    release_seqs = list(release_seqs)
    for seq, release_seq in requests:
        admitted = sum(end is None or end >= seq for end in release_seqs) < capacity
        release_seqs += [release_seq] * admitted
        yield admitted


def simulate_moves(locations, capacities, moves):
    """Yield whether each `(item, target)` move is accepted, updating `locations` in place."""
    occupancy = Counter(locations.values())
    for item, target in moves:
        accepted = capacities[target] is None or occupancy[target] < capacities[target]
        if accepted:
            occupancy.subtract([locations[item]])
            occupancy.update([target])
            locations[item] = target
        yield accepted


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def move_vehicles_in_order(tables):
    capacities = {
        row["asset_id"]: row["parking_places"]
        for row in tables["assets"]
        if row["kind"] == "office"
    }
    locations = {
        row["asset_id"]: row["site_id"]
        for row in tables["assets"]
        if row["kind"] == "vehicle"
    }
    requests = [
        (row["seq"], row["asset_id"], row["site_id"])
        for row in calls_in_order(tables, "move_vehicle")
    ]
    valid_moves = {
        seq: (vehicle, office)
        for seq, vehicle, office in requests
        if vehicle in locations and office in capacities
    }
    decisions = simulate_moves(locations, capacities, valid_moves.values())
    outcomes = []
    for seq, vehicle, _ in requests:
        outcome = (
            "invalid"
            if seq not in valid_moves
            else "accepted" if next(decisions) else "Not enough room in this office!"
        )
        outcomes.append((seq, outcome, locations.get(vehicle)))
    return outcomes, locations


def replay_bakery_journal(tables):
    products = {row["asset_id"] for row in tables["assets"] if row["kind"] == "product"}
    customers = {
        row["person_id"] for row in tables["people"] if row["kind"] == "customer"
    }
    existing_feedback = {
        row["feedback_id"]: row for row in tables["feedbacks"]
    }.values()
    feedback = [
        (row["product_id"], row["customer_id"], row["rate"], False)
        for row in existing_feedback
    ]
    for request in calls_in_order(tables, "send_feedback", "delete_product"):
        product, customer, rating = (
            request["asset_id"],
            request["person_id"],
            request["amount"],
        )
        if request["kind"] == "delete_product":
            if product in products:
                products.remove(product)
                feedback = [row for row in feedback if row[0] != product]
        elif (rating is None or 0 <= rating <= 10) and (
            product is None or product in products
        ):
            if customer is None or (
                customer in customers
                and sum(row[1] == customer for row in feedback) < 3
            ):
                feedback.append((product, customer, rating, True))
    result = []
    for product in products:
        product_feedback = [row for row in feedback if row[0] == product]
        ratings = [row[2] for row in product_feedback if row[2] is not None]
        avg_rating = (
            (sum(ratings) / len(ratings)).quantize(Decimal("0.000001"), ROUND_DOWN)
            if ratings
            else None
        )
        result.append(
            (
                product,
                len(product_feedback),
                sum(row[3] for row in product_feedback),
                avg_rating,
            )
        )
    return result
