import json
from collections import Counter
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import combinations, product

from tests.brute_force.data import group_by_key, package


def token_set(row):
    return frozenset(row.tokens or ()) - {None}


def to_token_sets(rows):
    return [tokens for row in rows if (tokens := token_set(row))]


def token_sets_by_basket_id(data):
    sets_by_id = group_by_key(
        (row.basket_id, token_set(row)) for row in data.install_baskets
    )
    return {
        basket_id: frozenset().union(*token_sets)
        for basket_id, token_sets in sets_by_id.items()
    }


def threshold(baskets):
    return max(5, -(-len(baskets) // 500))


def build_inverted_index(token_sets):
    """Map each token to the positions of the sets that contain it."""
    return {
        token: set(positions)
        for token, positions in group_by_key(
            (t, i) for i, s in enumerate(token_sets) for t in s
        ).items()
    }


def find_containing_sets(index, tokens):
    return set.intersection(*(index.get(token, set()) for token in tokens))


def mine(baskets, min_count):
    """Return the support count of each frequent itemset, keyed by its sorted tuple of tokens."""
    counts = {}

    def extend_prefix(prefix, candidates):
        candidates = [
            (token, tidset) for token, tidset in candidates if len(tidset) >= min_count
        ]
        for position, (token, tidset) in enumerate(candidates):
            counts[*prefix, token] = len(tidset)
            extend_prefix(
                (*prefix, token),
                [
                    (other, tidset & other_tidset)
                    for other, other_tidset in candidates[position + 1 :]
                ],
            )

    extend_prefix((), sorted(build_inverted_index(baskets).items()))
    return counts


def generate_rules(baskets, min_count):
    counts = mine(baskets, min_count)
    for itemset, freq in counts.items():
        for size in range(1, len(itemset)):
            for consequent in combinations(itemset, size):
                antecedent = tuple(
                    token for token in itemset if token not in consequent
                )
                if freq * 10 >= counts[antecedent] * 7:
                    confidence = freq / counts[antecedent]
                    lift = confidence * len(baskets) / counts[consequent]
                    yield antecedent, consequent, freq, freq / len(
                        baskets
                    ), confidence, lift


def named_package(token):
    if token.startswith("apt_"):
        return "apt", token[4:]
    if token.startswith("pip_") and not token.startswith(("pip_req_", "pip_vcs_")):
        return package("pip", token[4:].split("[")[0])
    return None


@cache
def _basket_token_sets(data):
    return to_token_sets(data.install_baskets)


@cache
def _mine_frequent_itemsets(data):
    return mine(_basket_token_sets(data), threshold(_basket_token_sets(data)))


def _format_basket_lines(data, forbidden, format_line):
    for row in data.install_baskets:
        tokens = [token for token in row.tokens or () if token]
        if tokens and not set(forbidden) & set("".join(tokens)):
            yield row.basket_id, tokens, format_line([str(row.basket_id), *tokens])


def basket_text(data):
    return _format_basket_lines(data, " \t\r\n", " ".join)


def basket_csv(data):
    def quote_field(field):
        return (
            '"' + field.replace('"', '""') + '"'
            if "," in field or '"' in field
            else field
        )

    return _format_basket_lines(
        data, "\r\n", lambda fields: ",".join(map(quote_field, fields))
    )


def weighted_baskets(data):
    return [
        (sorted(tokens), weight)
        for tokens, weight in Counter(_basket_token_sets(data)).items()
    ]


def frequent_items(data):
    baskets = _basket_token_sets(data)
    for token, positions in build_inverted_index(baskets).items():
        yield token, len(positions), len(positions) / len(baskets), len(
            positions
        ) >= threshold(baskets)


def prune_baskets(data):
    counts = _mine_frequent_itemsets(data)
    for row in data.install_baskets:
        if frequent := sorted(
            ((counts[token,], token) for token in token_set(row) if (token,) in counts),
            reverse=True,
        ):
            yield row.basket_id, [token for _, token in frequent]


def frequent_itemsets(data):
    return [
        (itemset, len(itemset), freq, freq / len(_basket_token_sets(data)))
        for itemset, freq in _mine_frequent_itemsets(data).items()
    ]


def apriori_itemsets(data):
    baskets = [set(tokens) for _, tokens, _ in basket_csv(data)]
    counts = mine(baskets, -(-len(baskets) // 100))
    return [
        (itemset, len(itemset), freq, freq / len(baskets))
        for itemset, freq in counts.items()
        if len(itemset) <= 3
    ]


def itemset_support(data):
    for month, rows in group_by_key(
        (row.logged_at.date().replace(day=1), row) for row in data.install_baskets
    ).items():
        if baskets := to_token_sets(rows):
            index = build_inverted_index(baskets)
            for itemset in _mine_frequent_itemsets(data):
                freq = len(find_containing_sets(index, itemset))
                yield itemset, month, freq, freq / len(baskets)


def candidate_itemsets(data):
    counts = _mine_frequent_itemsets(data)
    for prefix, last_items in group_by_key(
        (itemset[:-1], itemset[-1]) for itemset in counts
    ).items():
        for pair in combinations(sorted(last_items), 2):
            yield prefix + pair, len(prefix) + 2, prefix + pair in counts


def closed_itemsets(data):
    itemsets = list(_mine_frequent_itemsets(data))
    freqs = list(_mine_frequent_itemsets(data).values())
    index = build_inverted_index(itemsets)
    for position, itemset in enumerate(itemsets):
        supersets = find_containing_sets(index, itemset) - {position}
        if all(freqs[other] < freqs[position] for other in supersets):
            yield itemset, freqs[position], not supersets


@cache
def mine_rules(data):
    return list(
        generate_rules(_basket_token_sets(data), threshold(_basket_token_sets(data)))
    )


def association_rules(data):
    return [rule for rule in mine_rules(data) if len(rule[1]) == 1]


def multi_consequent_rules(data):
    return [rule for rule in mine_rules(data) if len(rule[1]) > 1]


def export_rules(data):
    for *sides, _, _, confidence, _ in mine_rules(data):
        left, right = (
            json.dumps(side, separators=(",", ":"), ensure_ascii=False)
            for side in sides
        )
        yield (
            f"{left} --> {right} conf:{Decimal(str(confidence)).quantize(Decimal('0.0001'), ROUND_HALF_UP)}",
        )


def basket_completions(data):
    baskets_by_id = token_sets_by_basket_id(data)
    ids = list(baskets_by_id)
    index = build_inverted_index(baskets_by_id.values())
    max_confidence = {}
    for antecedent, (token,), _, _, confidence, _ in association_rules(data):
        for position in find_containing_sets(index, antecedent) - index[token]:
            max_confidence[ids[position], token] = max(
                confidence, max_confidence.get((ids[position], token), 0)
            )
    for basket_id, candidates in group_by_key(
        (i, (-confidence, token)) for (i, token), confidence in max_confidence.items()
    ).items():
        for rank, (neg_confidence, token) in enumerate(sorted(candidates)[:3], 1):
            yield basket_id, rank, token, -neg_confidence


def rule_holdout_accuracy(data):
    cutoff = datetime(2024, 3, 1, tzinfo=UTC)
    train_baskets = to_token_sets(
        row for row in data.install_baskets if row.logged_at < cutoff
    )
    index = build_inverted_index(
        to_token_sets(row for row in data.install_baskets if row.logged_at >= cutoff)
    )
    for antecedent, consequent, _, _, confidence, _ in generate_rules(
        train_baskets, threshold(train_baskets)
    ):
        if len(consequent) == 1:
            n_fired = len(find_containing_sets(index, antecedent))
            n_correct = len(find_containing_sets(index, antecedent + consequent))
            yield antecedent, consequent[0], confidence, n_fired, n_correct, (
                n_correct / n_fired if n_fired else None
            )


def system_package_rules(data):
    package_counts, pair_counts, n_baskets = Counter(), Counter(), 0
    for tokens in _basket_token_sets(data):
        packages = {pkg for token in tokens if (pkg := named_package(token)) and pkg[1]}
        pip_packages, apt_packages = (
            [pkg for pkg in packages if pkg[0] == system] for system in ("pip", "apt")
        )
        if pip_packages and apt_packages:
            n_baskets += 1
            package_counts.update(packages)
            pair_counts.update(product(pip_packages, apt_packages))
    return [
        (
            pip[1],
            apt[1],
            freq,
            freq / package_counts[pip],
            freq / package_counts[pip] * n_baskets / package_counts[apt],
        )
        for (pip, apt), freq in pair_counts.items()
        if freq >= 5 and freq * 10 >= package_counts[pip] * 7
    ]
