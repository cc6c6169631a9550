import json
import re
from collections import Counter
from datetime import UTC, datetime
from functools import cache

from tests.brute_force import extraction, graph
from tests.brute_force.data import group_by_key, label, pip_key
from tests.brute_force.python_source import analyse_source, recover_imports


def _to_json(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _validation_error(project, languages=("python",)):
    if (project.out_format or "dockerfile") not in (
        "dockerfile",
        "install-commands",
        "metadata",
    ):
        return "format"
    if (project.only_rules or "deps") not in ("deps", "assoc"):
        return "only"
    return None if (project.lang or "python") in languages else "language"


@cache
def _source_files_by_project(data):
    return group_by_key((file.project_id, file) for file in data.source_files)


@cache
def files(data):
    """Map each ``project_id`` to a list of ``(source_files row, analysis result)`` pairs."""
    stdlib = {row.module_name for row in data.stdlib_modules}
    files_by_project = {}
    for project in data.projects:
        root = project.project_path.rstrip("/")
        files_by_project[project.project_id] = [
            (file, analyse_source(file.source_text, stdlib))
            for file in sorted(
                _source_files_by_project(data)[project.project_id],
                key=lambda file: file.file_path,
            )
            if re.fullmatch(re.escape(root) + r"(/[^/]*\.py)?", file.file_path)
        ]
    return files_by_project


def _all_analyzed_files(data):
    return [pair for pairs in files(data).values() for pair in pairs]


def imports(data, project_id):
    return sorted(
        {
            module
            for _, analysis in files(data)[project_id]
            for module in analysis.third_party
        }
    )


@cache
def _pip_names(data):
    return {row.pkg_name for row in data.packages if row.pkg_system == "pip"}


@cache
def matches(data, module):
    """Map the key of each pip package matching ``module`` to its ``[by_resource, by_name, on_boundary]`` flags."""
    candidates = (
        [(pip_key(module), (False, True, True))] if module in _pip_names(data) else []
    )
    for end in range(1, len(module) + 1):
        providers = graph.links(data, "provides").get(module[:end], ())
        on_boundary = module[end : end + 1] in ("", ".")
        candidates += [
            (key, (True, False, on_boundary))
            for system, key in providers
            if system == "pip"
        ]
    return {
        key: [any(flag) for flag in zip(*flags)]
        for key, flags in group_by_key(candidates).items()
    }


def declared_keys(data, project):
    """Return the pip keys declared in the project's ``requirements.txt``, or None if it has no such file."""
    path = project.project_path.rstrip("/") + "/requirements.txt"
    for file in _source_files_by_project(data)[project.project_id]:
        if file.file_path == path and file.source_text is not None:
            mentions = extraction.requirement_mentions(file.source_text)
            return {
                pip_key(mention.split("[")[0])
                for _, kind, mention in mentions
                if kind == "pkg"
            } - {""}
    return None


class InferencePlan:
    """End-to-end dependency inference for a single project."""

    def __init__(self, data, project, edge_sets, registry, recover=False):
        self.id = project.project_id
        self.project = project
        self.registry = registry
        self.files, self.imports = files(data)[self.id], imports(data, self.id)
        self.unparsed = [
            file.source_text
            for file, analysis in self.files
            if analysis.status == "syntax_error"
        ]
        stdlib = {row.module_name for row in data.stdlib_modules}
        recovered_modules = {
            name for text in self.unparsed * recover for name in recover_imports(text)
        }
        self.recovered = sorted(
            name
            for name in recovered_modules - {*self.imports}
            if name.split(".")[0] not in stdlib
        )
        self.imports += self.recovered
        self.matched = {key for module in self.imports for key in matches(data, module)}
        candidates = self.matched | set(map(pip_key, self.imports))
        self.roots = sorted(
            ("pip", key) for key in candidates if self.is_valid(("pip", key))
        )
        self.edges = edge_sets[project.only_rules or None]
        self.hops = graph.distances(self.edges, self.roots)
        self.order = []
        self.transitive = []
        visited = set()
        for root in self.roots:
            self._visit(root, root, visited)

    def _visit(self, node, root, visited):
        if node in visited:
            return
        visited.add(node)
        for neighbor in self.edges.get(node, ()):
            self._visit(neighbor, root, visited)
        if self.is_valid(node):
            self.order.append(node)
            if node != root:
                self.transitive.append(node)

    def name(self, node):
        return graph.install_name(self.registry, node)

    def is_valid(self, node):
        return self.name(node) is not None

    def n_name_resolutions(self):
        return sum(
            root[1] in self.matched and self.name(root) not in self.imports
            for root in self.roots
        )

    def steps(self, versions=None):
        steps = (
            [["apt-get", "update"]]
            if any(system == "apt" for system, _ in self.order)
            else []
        )
        for node in self.order:
            install_prefix, separator = (
                (["pip", "install"], "==")
                if node[0] == "pip"
                else (["apt-get", "install", "-y"], "=")
            )
            steps.append(
                [
                    *install_prefix,
                    self.name(node)
                    + (separator + versions[node] if node in (versions or {}) else ""),
                ]
            )
        return steps

    def commands(self):
        return ",".join(map(" ".join, self.steps()))

    def _copy_and_cmd(self):
        src = self.project.project_path.rstrip("/")
        dst = "/" + src.split("/")[-1]
        default_cmd = ["python3" if self.project.lang == "py3" else "python", dst]
        return (
            src,
            dst,
            [word for word in self.project.cmd or () if word is not None]
            or default_cmd,
        )

    def dockerfile(self):
        src, dst, cmd = self._copy_and_cmd()
        run_instructions = "".join(f"RUN {_to_json(step)}\n" for step in self.steps())
        version = "3.13" if self.project.lang == "py3" else "2.7.13"
        return f"FROM python:{version}\nCOPY {src} {dst}\n{run_instructions}CMD {_to_json(cmd)}\n"

    def metadata(self):
        def serialize_packages(nodes):
            return [{"name": self.name(node), "system": node[0]} for node in nodes]

        def serialize_command(words):
            return {"command": words[0], "args": words[1:]}

        src, dst, cmd = self._copy_and_cmd()
        parse_results = {
            file.file_path: {
                "imports": sorted(analysis.third_party),
                "calls": sorted(analysis.calls),
            }
            for file, analysis in self.files
        }
        direct = {
            "count": len(self.roots),
            "nameResolutions": self.n_name_resolutions(),
            "items": serialize_packages(self.roots),
        }
        document = {
            "importedResources": {"count": len(self.imports), "items": self.imports},
            "directDependencies": direct,
            "transitiveDependencies": {
                "count": len(self.transitive),
                "items": serialize_packages(self.transitive),
            },
            "packageParseResult": parse_results,
            "dependencies": serialize_packages(self.order),
            "dockerfileData": {
                "imagename": "python",
                "imageversion": "2.7.13",
                "cmd": serialize_command(cmd),
                "run": list(map(serialize_command, self.steps())),
                "copy": [{"src": src, "dst": dst}],
            },
            "dockerfile": self.dockerfile(),
            "installCommands": self.commands(),
        }
        return _to_json(document)


class CondaInferencePlan(InferencePlan):
    def name(self, node):
        return node[1] if node[0] == "conda" else super().name(node)

    def steps(self):
        used_systems = {system for system, _ in self.order}
        setup_commands = {"apt": "apt-get update", "conda": "conda update -y conda"}
        install_prefixes = {
            "apt": "apt-get install -y",
            "conda": "conda install -y",
            "pip": "pip install",
        }
        install_commands = [
            [*install_prefixes[node[0]].split(), self.name(node)] for node in self.order
        ]
        return [
            step.split()
            for system, step in setup_commands.items()
            if system in used_systems
        ] + install_commands


def _adjacency_by_rule_source(data, associated=None):
    resource_pairs = graph.count_resource_pairs(data)
    associated = (
        graph.count_association_pairs(data) if associated is None else associated
    )
    return {
        None: graph.build_adjacency_list(resource_pairs, associated),
        "deps": graph.build_adjacency_list(resource_pairs),
        "assoc": graph.build_adjacency_list(associated),
    }


@cache
def plans(data, before=None, associated=None, recover=False):
    edge_sets = _adjacency_by_rule_source(data, associated)
    return [
        InferencePlan(data, p, edge_sets, graph.registry(data, before), recover)
        for p in data.projects
        if not _validation_error(p)
    ]


def validate_requests(data):
    return [
        (
            p.project_id,
            p.lang or "python",
            p.out_format or "dockerfile",
            p.only_rules or None,
            _validation_error(p),
        )
        for p in data.projects
    ]


def read_sources(data):
    return [
        (*f[:2], None if f.source_text is None else len(f.source_text), analysis.status)
        for f, analysis in _all_analyzed_files(data)
    ]


def python_imports(data):
    return [
        (*file[:2], name, name in analysis.third_party)
        for file, analysis in _all_analyzed_files(data)
        for name in analysis.modules
    ]


def third_party_imports(data):
    return [row[:3] for row in python_imports(data) if row[3]]


def recovered_imports(data):
    stdlib = {row.module_name for row in data.stdlib_modules}
    unparsed_files = [
        file
        for file, analysis in _all_analyzed_files(data)
        if analysis.status == "syntax_error"
    ]
    return [
        (*f[:2], name, name.split(".")[0] not in stdlib)
        for f in unparsed_files
        for name in recover_imports(f.source_text)
    ]


def project_imports(data):
    return [
        (*key, count)
        for key, count in Counter(
            (row[0], row[2]) for row in third_party_imports(data)
        ).items()
    ]


def python_call_sites(data):
    return [
        (*file[:2], *site, count)
        for file, analysis in _all_analyzed_files(data)
        for site, count in analysis.sites.items()
    ]


def qualify_calls(data):
    return [
        (*file[:2], call)
        for file, analysis in _all_analyzed_files(data)
        for call in analysis.calls
    ]


def api_usage_ranking(data):
    project_ids_by_call = group_by_key(
        (call, file.project_id)
        for file, analysis in _all_analyzed_files(data)
        for call in analysis.calls
        if "." in call
        and call.split(".")[0]
        in {module.split(".")[0] for module in analysis.third_party}
    )
    calls_by_library = group_by_key(
        (call.split(".")[0], (-len(set(ids)), call, len(ids)))
        for call, ids in project_ids_by_call.items()
    )
    for library, calls in calls_by_library.items():
        for rank, (neg_n_projects, call, n_files) in enumerate(sorted(calls)[:5], 1):
            yield library, rank, call, -neg_n_projects, n_files


def _module_counts(data):
    return Counter(module for _, module, _ in project_imports(data))


def lookup_packages(data):
    return [
        (module, key, *flags)
        for module in _module_counts(data)
        for key, flags in matches(data, module).items()
    ]


def unresolved_imports(data):
    registry = graph.registry(data)
    for module, count in _module_counts(data).items():
        if not any(
            graph.is_valid(registry, ("pip", key))
            for key in [*matches(data, module), pip_key(module)]
        ):
            unmatched_reason = (
                "not_released" if pip_key(module) in registry else "unknown"
            )
            yield module, count, (
                "invalid_match" if matches(data, module) else unmatched_reason
            )


def direct_dependencies(data):
    return [
        (p.id, root[1], p.name(root), root[1] in p.matched)
        for p in plans(data)
        for root in p.roots
    ]


def dependency_closure(data):
    return [
        (p.id, *node, hops, p.is_valid(node))
        for p in plans(data)
        for node, hops in p.hops.items()
    ]


def dependency_paths(data):
    for plan in plans(data):
        paths_by_node = group_by_key((root, [label(root)]) for root in plan.roots)
        for node, hops in plan.hops.items():
            shortest_path = min(paths_by_node[node], key=lambda path: (len(path), path))
            for neighbor in plan.edges.get(node, ()):
                paths_by_node[neighbor].append([*shortest_path, label(neighbor)])
            if hops and plan.is_valid(node):
                yield plan.id, *node, shortest_path


def install_order(data):
    return [
        (p.id, position, *node, p.name(node), node in p.roots, node in p.transitive)
        for p in plans(data)
        for position, node in enumerate(p.order, 1)
    ]


def inference_summary(data):
    for p in plans(data):
        direct = list(map(p.name, p.roots))
        transitive = list(map(p.name, p.transitive))
        yield p.id, len(p.imports), p.imports, len(
            direct
        ), direct, p.n_name_resolutions(), len(transitive), transitive


def install_steps(data):
    labeled_versions = sorted(row for row in data.package_versions if row.version_label)
    versions = {
        graph.nodes(data).get(row.package_id): row.version_label
        for row in labeled_versions
    }
    for plan in plans(data):
        for step_no, (step, pinned_step) in enumerate(
            zip(plan.steps(), plan.steps(versions)), 1
        ):
            yield plan.id, step_no, step[0], step[1:], pinned_step[1:]


def render_install_commands(data):
    return [(plan.id, plan.commands()) for plan in plans(data)]


def render_dockerfiles(data):
    return [(plan.id, plan.dockerfile()) for plan in plans(data)]


def render_requirements(data):
    for plan in plans(data):
        lines = [plan.name(node) + "\n" for node in plan.order if node[0] == "pip"]
        yield plan.id, "".join(lines), len(lines)


def render_metadata(data):
    return [(plan.id, plan.metadata()) for plan in plans(data)]


def infer_environments(data):
    renderers = {
        "dockerfile": InferencePlan.dockerfile,
        "install-commands": InferencePlan.commands,
        "metadata": InferencePlan.metadata,
    }
    plans_by_id = {plan.id: plan for plan in plans(data)}
    for project_id, _, out_format, _, error in validate_requests(data):
        if not error and any(
            system not in ("pip", "apt") for system, _ in plans_by_id[project_id].hops
        ):
            error = "system"
        yield project_id, out_format, error, (
            None if error else renderers[out_format](plans_by_id[project_id])
        )


def infer_from_stored_graph(data):
    merged_pairs = frozenset(
        (edge[:2], edge[2:4]) for edge in graph.graph_association_upsert(data)
    )
    return [
        (plan.id, len(plan.order), plan.dockerfile())
        for plan in plans(data, associated=merged_pairs)
    ]


def infer_legacy_projects(data):
    return [
        (plan.id, len(plan.unparsed), plan.recovered, plan.dockerfile())
        for plan in plans(data, recover=True)
    ]


def infer_with_added_systems(data):
    edge_sets = _adjacency_by_rule_source(data)
    for project in data.projects:
        error = _validation_error(project, ("python", "py3"))
        plan = (
            None
            if error
            else CondaInferencePlan(data, project, edge_sets, graph.registry(data))
        )
        if error or any(
            system not in ("pip", "apt", "conda") for system, _ in plan.hops
        ):
            yield project.project_id, error or "system", None, None
        else:
            yield project.project_id, None, len(plan.order), plan.dockerfile()


def corpus_to_dockerfiles(data):
    rules = graph.mine_package_rules(
        [set(tokens) for _, _, tokens in extraction.extract_baskets(data)]
    )
    mined_pairs = frozenset(
        (graph.package(*rule[:2]), graph.package(*rule[2:4])) for rule in rules
    )
    return [
        (plan.id, len(plan.order), plan.dockerfile())
        for plan in plans(data, associated=mined_pairs)
    ]


def stale_plan_refresh(data):
    return [
        (
            new.id,
            old.commands(),
            new.commands(),
            len({*new.order} - {*old.order}),
            len({*old.order} - {*new.order}),
        )
        for old, new in zip(
            plans(data, before=datetime(2024, 2, 15, tzinfo=UTC)), plans(data)
        )
        if old.commands() != new.commands()
    ]


def rule_source_comparison(data):
    resource_pairs = graph.count_resource_pairs(data)
    association_pairs = graph.count_association_pairs(data)
    source_combinations = (
        [resource_pairs],
        [association_pairs],
        [resource_pairs, association_pairs],
        [resource_pairs, graph.count_strong_pairs(data)],
    )
    edge_sets = [
        graph.build_adjacency_list(*sources) for sources in source_combinations
    ]
    return [
        (
            p.id,
            len(p.roots),
            *(
                sum(map(p.is_valid, graph.distances(edges, p.roots)))
                for edges in edge_sets
            ),
        )
        for p in plans(data)
    ]


def declared_vs_inferred(data):
    for plan in plans(data):
        if (declared := declared_keys(data, plan.project)) is not None:
            installed = {key for system, key in plan.order if system == "pip"}
            direct = {key for _, key in plan.roots}
            unused = sorted(declared - installed)
            undeclared = sorted(direct - declared)
            yield plan.id, len(declared), len(declared & installed), unused, undeclared


def shared_environments(data):
    project_ids_by_environment = group_by_key(
        (tuple(sorted(map(label, plan.order))), plan.id)
        for plan in plans(data)
        if plan.order
    )
    return [
        (min(ids), environment, len(ids))
        for environment, ids in project_ids_by_environment.items()
    ]


def package_impact(data):
    hops_from_packages = group_by_key(
        pair for hops in graph.reach(data).values() for pair in hops.items()
    )
    hops_from_projects = group_by_key(
        pair for plan in plans(data) for pair in plan.hops.items()
    )
    return [
        (
            *node,
            hops.count(1),
            len(hops) - 1,
            hops_from_projects[node].count(0),
            len(hops_from_projects[node]),
        )
        for node, hops in hops_from_packages.items()
    ]
