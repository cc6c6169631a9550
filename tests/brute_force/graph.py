import json
import math
import statistics
from collections import Counter
from functools import cache

from tests.brute_force import mining
from tests.brute_force.data import group_by_key, label, package, pip_key


def parse_registry_record(row):
    if row.http_status == 404:
        return None, 0
    try:
        body = json.loads(row.body)
        name = body["info"]["name"]
    except (ValueError, TypeError, KeyError):
        return None
    if row.http_status != 200 or not isinstance(name, str):
        return None
    releases = (
        body["releases"].values() if isinstance(body.get("releases"), dict) else ()
    )
    return name, sum(len(files) for files in releases if isinstance(files, list))


@cache
def registry(data, before=None):
    """Map each pip key to the ``(name, n_release_files, fetched_at)`` of its latest usable registry lookup."""
    rows = sorted(data.registry_log, key=lambda row: (row.fetched_at, row.lookup_id))
    rows = [row for row in rows if before is None or row.fetched_at < before]
    return {
        pip_key(row.asked_name): (*record, row.fetched_at)
        for row in rows
        if (record := parse_registry_record(row))
    }


def install_name(registry_records, node):
    system, key = node
    if system == "pip" and key in registry_records and registry_records[key][1]:
        return registry_records[key][0]
    return key if system == "apt" else None


def is_valid(registry_records, node):
    return install_name(registry_records, node) is not None


@cache
def nodes(data):
    """Map each ``package_id`` to its ``(system, key)`` graph node."""
    return {
        row.package_id: package(row.pkg_system, row.pkg_name) for row in data.packages
    }


@cache
def links(data, link_type):
    """Map each resource name to the set of packages that have a ``link_type`` link to it."""
    node_by_version = {
        row.version_id: nodes(data).get(row.package_id) for row in data.package_versions
    }
    rows = [
        row
        for row in data.resource_links
        if row.link_type == link_type and row.resource_name
    ]
    packages_by_resource = group_by_key(
        (row.resource_name, node_by_version[row.version_id])
        for row in rows
        if node_by_version.get(row.version_id)
    )
    return {name: set(packages) for name, packages in packages_by_resource.items()}


def count_resource_pairs(data):
    providers = links(data, "provides")
    needs = links(data, "needs").items()
    return Counter(
        (src, dst)
        for name, consumers in needs
        for src in consumers
        for dst in providers.get(name, ())
        if src != dst
    )


def resolve_association_endpoints(data, rows):
    for row in rows:
        src = nodes(data).get(row.src_id)
        dst = nodes(data).get(row.dst_id)
        if src and dst and src != dst:
            yield (src, dst), row


def count_association_pairs(data, rows=None):
    return Counter(
        pair
        for pair, _ in resolve_association_endpoints(
            data, data.associations if rows is None else rows
        )
    )


def count_strong_pairs(data):
    strong_ids = {association_id for association_id, *_ in strong_associations(data)}
    return count_association_pairs(
        data, [row for row in data.associations if row.association_id in strong_ids]
    )


def build_adjacency_list(*pair_sets):
    return dict(group_by_key(sorted(set().union(*pair_sets))))


def distances(edges, roots):
    hops, queue = dict.fromkeys(roots, 0), list(roots)
    for node in queue:
        for neighbor in edges.get(node, ()):
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops


@cache
def all_edges(data):
    return build_adjacency_list(
        count_resource_pairs(data), count_association_pairs(data)
    )


@cache
def reach(data):
    return {
        node: distances(all_edges(data), [node]) for node in set(nodes(data).values())
    }


def mine_package_rules(baskets):
    def is_package(token):
        return mining.named_package(token) and len(token) > 4

    for antecedent, consequent, _, _, confidence, lift in mining.generate_rules(
        baskets, mining.threshold(baskets)
    ):
        if (
            len(antecedent) == len(consequent) == 1
            and is_package(*antecedent)
            and is_package(*consequent)
        ):
            yield *antecedent[0].split("_", 1), *consequent[0].split(
                "_", 1
            ), confidence, lift


def graph_load(data):
    node_by_id = nodes(data)
    version_ids = {row.version_id for row in data.package_versions}

    def has_valid_metrics(row):
        return (
            None not in (row.confidence, row.lift)
            and 0 <= row.confidence <= 1
            and 0 <= row.lift < math.inf
        )

    return {
        "unknown_system": sum(
            row.pkg_system not in ("pip", "apt") for row in data.packages
        ),
        "duplicate_package": len(node_by_id) - len(set(node_by_id.values())),
        "package_without_version": len(
            node_by_id.keys() - {row.package_id for row in data.package_versions}
        ),
        "orphan_version": sum(
            row.package_id not in node_by_id for row in data.package_versions
        ),
        "orphan_link": sum(
            row.version_id not in version_ids for row in data.resource_links
        ),
        "bad_link": sum(
            not r.resource_name or r.link_type not in ("provides", "needs")
            for r in data.resource_links
        ),
        "repeated_link": len(data.resource_links) - len(set(data.resource_links)),
        "orphan_association": sum(
            row.src_id not in node_by_id or row.dst_id not in node_by_id
            for row in data.associations
        ),
        "self_association": sum(row.src_id == row.dst_id for row in data.associations),
        "bad_measure": sum(not has_valid_metrics(row) for row in data.associations),
    }.items()


def registry_snapshot(data):
    return [
        (key, name, n_files, n_files > 0)
        for key, (name, n_files, _) in registry(data).items()
    ]


def normalize_packages(data):
    ids_by_node = group_by_key(
        (node, package_id) for package_id, node in nodes(data).items()
    )
    rows = ((row, nodes(data)[row.package_id]) for row in data.packages)
    return [
        (*row, node[1], min(ids_by_node[node]), len(ids_by_node[node]))
        for row, node in rows
    ]


def validate_packages(data):
    registry_records = registry(data)
    return [
        (*node, is_valid(registry_records, node), install_name(registry_records, node))
        for node in set(nodes(data).values())
    ]


def resource_edges(data):
    return [
        (*src, *dst, count) for (src, dst), count in count_resource_pairs(data).items()
    ]


def association_edges(data):
    return [
        (*src, *dst, count)
        for (src, dst), count in count_association_pairs(data).items()
    ]


def dependency_edges(data):
    resource_pairs = count_resource_pairs(data)
    association_pairs = count_association_pairs(data)
    return [
        (*pair[0], *pair[1], pair in resource_pairs, pair in association_pairs)
        for pair in resource_pairs | association_pairs
    ]


def strong_associations(data):
    finite_lift_rows = (
        row
        for row in data.associations
        if row.lift is not None and math.isfinite(row.lift)
    )
    for rows in group_by_key((row.src_id, row) for row in finite_lift_rows).values():
        lifts = [row.lift for row in rows]
        lift_threshold = statistics.mean(lifts) + 3 * (
            statistics.stdev(lifts) if len(lifts) > 1 else 0
        )
        yield from (
            (*row, lift_threshold)
            for row in rows
            if (row.confidence or 0) >= 0.8 and row.lift >= lift_threshold - 1e-9
        )


def resource_conflicts(data):
    provides = links(data, "provides")
    needs = links(data, "needs")
    for name in provides.keys() | needs.keys():
        providers = sorted(map(label, provides.get(name, ())))
        if len(providers) != 1:
            yield name, "ambiguous" if providers else "unprovided", providers, len(
                needs.get(name, ())
            )


def association_evidence(data):
    index = mining.build_inverted_index(
        [
            set(map(mining.named_package, tokens))
            for tokens in mining.to_token_sets(data.install_baskets)
        ]
    )
    for src, dst in count_association_pairs(data):
        n_src = len(mining.find_containing_sets(index, [src]))
        n_both = len(mining.find_containing_sets(index, [src, dst]))
        verdict = "supported" if n_both * 10 >= n_src * 7 else "weak"
        yield *src, *dst, n_src, n_both, *(
            (n_both / n_src, verdict) if n_src else (None, "unseen")
        )


def rules_to_graph(data):
    return mine_package_rules(mining.to_token_sets(data.install_baskets))


def graph_association_upsert(data):
    existing_edges = dict(
        resolve_association_endpoints(
            data, sorted(data.associations, key=lambda row: row.association_id)
        )
    )
    edges = {
        pair: (row.confidence, row.lift, "kept") for pair, row in existing_edges.items()
    }
    mined_edges = group_by_key(
        ((package(*rule[:2]), package(*rule[2:4])), rule[4:])
        for rule in rules_to_graph(data)
    )
    for pair, metrics in mined_edges.items():
        edges[pair] = *max(metrics), "updated" if pair in existing_edges else "inserted"
    return [(*src, *dst, *state) for (src, dst), state in edges.items() if src != dst]


def graph_export(data):
    rows = {
        f"package:{row.package_id}": (row.pkg_name, row.pkg_system, None, None)
        for row in data.packages
    }
    out_edges = set()
    for version_id, package_id, _ in data.package_versions:
        if package_id in nodes(data):
            rows[f"version:{version_id}"] = None, None, None, None
            out_edges.add((f"package:{package_id}", f"version>version:{version_id}"))
    for version_id, link_type, name in data.resource_links:
        edge_type = {"provides": "resource", "needs": "resource_dependency"}.get(
            link_type
        )
        if edge_type and name and f"version:{version_id}" in rows:
            rows[f"resource:{name}"] = name, None, None, None
            out_edges.add((f"version:{version_id}", f"{edge_type}>resource:{name}"))
    for association_id, src, dst, *metrics in data.associations:
        if src in nodes(data) and dst in nodes(data):
            rows[association_node := f"association:{association_id}"] = (
                None,
                None,
                *metrics,
            )
            out_edges |= {
                (f"package:{src}", f"association>{association_node}"),
                (association_node, f"association>package:{dst}"),
            }
    adjacency = group_by_key(sorted(out_edges))
    return [
        (node, node.split(":")[0], *values, adjacency[node])
        for node, values in rows.items()
    ]


def _strongly_connected_components(data):
    reachable = reach(data)
    return {
        node: frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }


def dependency_cycles(data):
    return [
        (*node, min(map(label, component)), len(component))
        for node, component in _strongly_connected_components(data).items()
        if len(component) > 1
    ]


def install_layers(data):
    components = _strongly_connected_components(data)
    edges = all_edges(data)

    @cache
    def compute_layer(component):
        successors = {
            components[neighbor]
            for node in component
            for neighbor in edges.get(node, ())
        } - {component}
        return max(
            (compute_layer(successor) + 1 for successor in successors), default=0
        )

    return [(*node, compute_layer(component)) for node, component in components.items()]


def package_rank(data):
    packages = set(nodes(data).values())
    edges = all_edges(data)
    scores = {node: 1 / len(packages) for node in packages}
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in edges
        )
        next_scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(packages) for node in packages
        }
        for node, targets in edges.items():
            for target in targets:
                next_scores[target] += 0.85 * scores[node] / len(targets)
        scores = next_scores
    return [(*node, score) for node, score in scores.items()]


def association_groups(data):
    strong_pairs = count_strong_pairs(data)
    edges = build_adjacency_list(
        strong_pairs, [(dst, src) for src, dst in strong_pairs]
    )
    components = ((node, distances(edges, [node])) for node in edges)
    return [
        (*node, min(map(label, component)), len(component))
        for node, component in components
    ]
