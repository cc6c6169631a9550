"""Quality checks for approximate and model-based queries, which have no single correct result.

Each function named after a query takes an ``InputTables`` and the query's result rows. It asserts
the exact invariants and the accuracy thresholds, and returns the measured metrics.
"""

from collections import Counter
from itertools import combinations
from statistics import fmean

from tests.brute_force import extraction, graph, inference, mining
from tests.brute_force.data import group_by_key, pip_key


def _share(outcomes):
    outcomes = list(outcomes)
    return fmean(outcomes) if outcomes else 1.0


def _fraction_within_tolerance(estimates, expected, rel_tol, abs_tol):
    return _share(
        abs(estimates[key] - exact) <= max(rel_tol * exact, abs_tol)
        for key, exact in expected.items()
    )


def _index_by_key(rows):
    """Index each row's last column by its other columns, which must form a unique key."""
    values = {tuple(row[:-1]): row[-1] for row in rows}
    assert len(values) == len(rows)
    return values


def approx_package_reach(data, rows):
    repos_by_key = group_by_key(
        ((extraction.token(mention), period), file.repo)
        for file in data.build_files
        for mention in extraction.extract_direct_mentions(file)
        if mention[1] == "pkg"
        for period in (f"{file.saved_at:%Y-%m}", "all")
    )
    estimates = _index_by_key(rows)
    expected = {key: len(set(repos)) for key, repos in repos_by_key.items()}
    assert estimates.keys() == expected.keys()
    assert all(estimate >= 1 for estimate in estimates.values())
    assert _fraction_within_tolerance(estimates, expected, 0.05, 2) >= 0.99
    assert _fraction_within_tolerance(estimates, expected, 0.2, 5) == 1
    return {"within 5%": _fraction_within_tolerance(estimates, expected, 0.05, 0)}


def approx_frequent_itemsets(data, rows):
    baskets = mining.to_token_sets(data.install_baskets)
    min_count = mining.threshold(baskets)
    index = mining.build_inverted_index(baskets)
    estimates = {
        itemset: estimate for (itemset,), estimate in _index_by_key(rows).items()
    }
    expected = {
        itemset: len(mining.find_containing_sets(index, itemset))
        for itemset in estimates
    }
    recall = _share(
        itemset in estimates for itemset in mining.mine(baskets, 1.25 * min_count)
    )
    precision = _share(
        exact >= 0.75 * min_count and abs(estimates[key] - exact) <= exact / 4
        for key, exact in expected.items()
    )
    assert all(expected.values())
    assert min(recall, precision) >= 0.99
    return {"recall": recall, "precision": precision}


def approx_similar_packages(data, rows):
    baskets = mining.to_token_sets(data.install_baskets)
    counts = {
        token: len(positions)
        for token, positions in mining.build_inverted_index(baskets).items()
        if len(positions) >= 5
    }
    pair_counts = Counter(
        pair
        for tokens in baskets
        for pair in combinations(sorted(counts.keys() & tokens), 2)
    )
    jaccard = {
        (a, b): overlap / (counts[a] + counts[b] - overlap)
        for (a, b), overlap in pair_counts.items()
    }
    assert _index_by_key(rows) == {
        pair: similarity for pair, similarity in jaccard.items() if similarity >= 0.5
    }
    return {"pairs": len(rows)}


def approx_closure_sizes(data, rows):
    estimates = _index_by_key(rows)
    expected = {node: len(closure) for node, closure in graph.reach(data).items()}
    assert estimates.keys() == expected.keys()
    assert all(estimates[node] == 1 for node, size in expected.items() if size == 1)
    assert _fraction_within_tolerance(estimates, expected, 0.15, 2) >= 0.95
    assert _fraction_within_tolerance(estimates, expected, 0.5, 5) == 1
    return {"within 5%": _fraction_within_tolerance(estimates, expected, 0.05, 0)}


def _rank_by_frequency(tokens):
    return [
        token
        for token, _ in sorted(
            Counter(tokens).items(), key=lambda pair: (-pair[1], pair[0])
        )
    ]


def learned_package_recommender(data, rows):
    baskets = mining.token_sets_by_basket_id(data)
    popular = _rank_by_frequency(
        token
        for basket_id, tokens in baskets.items()
        if basket_id % 5
        for token in tokens
    )
    vocabulary = set(popular)
    hits = []
    baseline_hits = []
    assert sorted(row[0] for row in rows) == sorted(
        i for i, tokens in baskets.items() if i % 5 == 0 and len(tokens) > 1
    )
    for basket_id, held_out, recommendations in rows:
        observed = baskets[basket_id] - {held_out}
        assert (
            held_out
            == sorted(baskets[basket_id])[abs(basket_id) // 5 % len(baskets[basket_id])]
        )
        baseline = [
            token for token in popular[: len(observed) + 5] if token not in observed
        ][:5]
        assert (
            len(recommendations)
            == len(vocabulary.intersection(recommendations) - observed)
            == len(baseline)
        )
        hits.append(held_out in recommendations)
        baseline_hits.append(held_out in baseline)
    assert len(rows) < 200 or _share(hits) >= min(1.5 * _share(baseline_hits), 0.9)
    return {"hit rate": _share(hits), "by popularity": _share(baseline_hits)}


def learned_apt_needs(data, rows):
    baskets = {
        i: tokens
        for i, tokens in mining.token_sets_by_basket_id(data).items()
        if {"apt_", "pip_"} <= {t[:4] for t in tokens}
    }
    train_baskets = [tokens for basket_id, tokens in baskets.items() if basket_id % 5]
    labels = _rank_by_frequency(
        token
        for tokens in train_baskets
        for token in tokens
        if token.startswith("apt_")
    )[:10]
    priors = {
        name: _share(name in tokens for tokens in train_baskets) for name in labels
    }
    predictions = _index_by_key(rows)
    assert predictions.keys() == {
        (i, name, name in baskets[i]) for i in baskets if i % 5 == 0 for name in labels
    }
    assert all(0 <= probability <= 1 for probability in predictions.values())
    pip_sets = {
        i: frozenset(token for token in tokens if token.startswith("pip_"))
        for i, tokens in baskets.items()
    }
    predictions_by_input = group_by_key(
        ((pip_sets[i], name), probability)
        for (i, name, _), probability in predictions.items()
    )
    assert all(
        len(set(probabilities)) == 1 for probabilities in predictions_by_input.values()
    )
    mse = _share(
        (probability - y_true) ** 2
        for (_, _, y_true), probability in predictions.items()
    )
    baseline_mse = _share(
        (priors[name] - y_true) ** 2 for _, name, y_true in predictions
    )
    assert len(baskets) - len(train_baskets) < 200 or mse <= 0.9 * baseline_mse
    return {"squared error": mse, "of the priors": baseline_mse}


def _sum_squared_distances(points):
    """Return the weighted sum of squared distances from the itemsets to their centroid."""
    total_weight = sum(weight for _, weight in points)
    weights_by_token = group_by_key(
        (token, weight) for itemset, weight in points for token in itemset
    )
    return sum(
        count - count * count / total_weight
        for count in map(sum, weights_by_token.values())
    )


def learned_stack_clusters(data, rows):
    clusters = _index_by_key(rows)
    assert (
        clusters.keys()
        == Counter(
            tuple(sorted(tokens)) for _, tokens in mining.prune_baskets(data)
        ).items()
    )
    assert set(clusters.values()) <= set(range(20))
    inertia = sum(
        map(
            _sum_squared_distances,
            group_by_key(
                (cluster, point) for point, cluster in clusters.items()
            ).values(),
        )
    )
    assert inertia <= 0.9 * _sum_squared_distances(clusters)
    return {"within clusters": inertia, "overall": _sum_squared_distances(clusters)}


def learned_import_resolver(data, rows):
    declared_by_module = group_by_key(
        (module, keys)
        for project in data.projects
        if (keys := inference.declared_keys(data, project))
        for module in {
            name.split(".")[0] for name in inference.imports(data, project.project_id)
        }
    )
    frequent_modules = [
        (module, len(projects))
        for module, projects in declared_by_module.items()
        if len(projects) >= 3
    ]
    assert sorted(row[:2] for row in rows) == sorted(frequent_modules)
    for module, _, key, providers in rows:
        assert any(key in keys for keys in declared_by_module[module])
        known_providers = graph.links(data, "provides").get(module, ())
        assert list(providers) == sorted(
            key for system, key in known_providers if system == "pip"
        )
    scored = [
        (key in providers, pip_key(module) in providers)
        for module, _, key, providers in rows
        if providers
    ]
    accuracy = _share(is_correct for is_correct, _ in scored)
    baseline = _share(is_correct for _, is_correct in scored)
    assert len(scored) < 50 or accuracy >= baseline
    return {"scored": len(scored), "accuracy": accuracy, "by name": baseline}


def nested_shell_installs(data, rows):
    rows_by_file = group_by_key((row[0], row) for row in sorted(rows))
    assert all(
        [row[1] for row in file_rows] == list(range(1, len(file_rows) + 1))
        for file_rows in rows_by_file.values()
    )
    top_level = group_by_key(
        (file_id, token)
        for file_id, _, _, _, is_nested, *_, token in sorted(rows)
        if not is_nested
    )
    # Strict extraction treats a backtick substitution as a package name, whereas this query parses it as a command.
    strict_tokens = (
        (file_id, token)
        for file_id, tokens in extraction.dockerfile_baskets(data)
        for token in tokens
    )
    assert top_level == group_by_key(
        pair for pair in strict_tokens if "`" not in pair[1]
    )
    return {"nested": sum(row[4] for row in rows)}
