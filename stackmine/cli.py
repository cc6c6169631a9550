"""Command-line entry point: ``python -m stackmine <job> --tables DIR --output DIR``."""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, overlay

from stackmine.ecosystems import DEFAULT_ECOSYSTEMS, Ecosystems
from stackmine.operators.baskets import DEFAULT_THRESHOLD, SupportThreshold, to_itemsets
from stackmine.operators.crawl import DEFAULT_BASE_URL
from stackmine.operators.extraction import FILE_TYPES
from stackmine.operators.graph import RULE_FLAGS, PackageGraph
from stackmine.operators.resolution import OUTPUT_FORMATS
from stackmine.operators.rules import DEFAULT_MIN_CONFIDENCE
from stackmine.plans.association_graph import mine_graph
from stackmine.plans.crawl import crawl_corpus
from stackmine.plans.end_to_end import corpus_to_dockerfiles
from stackmine.plans.extraction import extract_baskets, extract_file_baskets
from stackmine.plans.inference import containerize_projects, infer_environments
from stackmine.plans.knowledge import KnowledgeBase
from stackmine.plans.loading import load_graph
from stackmine.plans.mining import mine_rules
from stackmine.plans.recrawl import recrawl_to_graph
from stackmine.plans.stored_graph import build_stored_graph
from stackmine.queries.catalog import all_queries
from stackmine.session import build_session
from stackmine.sources.basket_files import read_baskets
from stackmine.sources.corpus import read_corpus
from stackmine.sources.folders import Folder, open_job_folder
from stackmine.sources.graph_files import write_graph_files
from stackmine.sources.manifests import ManifestSource
from stackmine.sources.plain_files import read_source_files
from stackmine.sources.scratch import materialize, scratch_path
from stackmine.sources.tables import SCHEMAS, Tables
from stackmine.streaming.extraction import BasketStream
from stackmine.streaming.fetch_match import FetchMatchStream
from stackmine.streaming.inference import InferenceStream
from stackmine.streaming.pair_rules import PairRuleStream
from stackmine.streaming.popularity import WeeklySupportStream
from stackmine.streaming.registry import RegistryStream

Options = argparse.Namespace

STREAMS = {
    "baskets": BasketStream,
    "weekly-support": WeeklySupportStream,
    "pair-rules": PairRuleStream,
    "fetch-match": FetchMatchStream,
    "registry": RegistryStream,
    "inference": InferenceStream,
}


def _threshold(options: Options) -> SupportThreshold:
    return SupportThreshold(options.min_count, options.min_support)


def _baskets(tables: Tables, options: Options) -> DataFrame:
    return (
        read_baskets(tables.spark, options.baskets)
        if options.baskets
        else tables.read("install_baskets")
    )


def _resolve_manifests(tables: Tables, options: Options) -> ManifestSource:
    return (
        dict(options.manifest or ())
        or options.manifests
        or tables.read("manifest_rows")
    )


def _ecosystems(options: Options) -> Ecosystems:
    ecosystems = options.ecosystems or DEFAULT_ECOSYSTEMS
    return ecosystems.with_image(*options.image) if options.image else ecosystems


def _load_knowledge_base(tables: Tables, options: Options) -> KnowledgeBase:
    knowledge_base = KnowledgeBase.load(
        tables, options.only_strong, options.graph, _ecosystems(options)
    )
    return replace(knowledge_base, whole_segments=options.whole_segments)


def _run_inference(
    projects: DataFrame,
    source_files: DataFrame,
    output: str,
    tables: Tables,
    options: Options,
) -> DataFrame:
    return infer_environments(
        projects,
        source_files,
        _load_knowledge_base(tables, options),
        output,
        options.recover_imports,
    )


def _parse_image(text: str) -> tuple[str, str]:
    name, _, version = text.rpartition(":")
    if not name or not version or "/" in version:
        raise argparse.ArgumentTypeError("expected NAME:VERSION")
    return name, version


def _load_ecosystems_file(path: str) -> Ecosystems:
    try:
        return Ecosystems.from_json(Path(path).read_text("utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_id_range(text: str) -> range:
    first, _, last = text.partition(":")
    return range(int(first), int(last) + 1)


def _parse_typed_path(text: str) -> tuple[str, str]:
    ftype, _, path = text.partition("=")
    if ftype not in FILE_TYPES or not path:
        raise argparse.ArgumentTypeError(
            f"expected FTYPE=PATH with one of the types {', '.join(FILE_TYPES)}"
        )
    return path, ftype


def _crawl(tables: Tables, options: Options) -> None:
    """Build a catalog and a corpus from manifests and fetched responses."""
    manifests = _resolve_manifests(tables, options)
    crawl_corpus(
        manifests,
        tables.read("fetch_log"),
        options.output,
        options.base_url,
        options.as_folders,
    )


def _recrawl(tables: Tables, options: Options) -> None:
    """Merge a new crawl into the corpus, mine a new graph, and report the changed edges."""
    inputs = (
        _resolve_manifests(tables, options),
        tables.read("fetch_log"),
        tables.read("build_files"),
    )
    changes = recrawl_to_graph(
        *inputs,
        options.output,
        _threshold(options),
        options.min_confidence,
        options.base_url,
    )
    (Folder(tables.spark, options.output) / "edge_changes").publish(
        changes.write.parquet
    )


def _extract(tables: Tables, options: Options) -> None:
    """Extract one basket of packages from every Dockerfile and requirements file."""
    files = (
        tables.spark.read.parquet(options.files)
        if options.files
        else tables.read_spread("build_files")
    )
    extract_baskets(files, tables.read("fetch_log"), options.output, options.lenient)


def _extract_folders(tables: Tables, options: Options) -> None:
    """Extract baskets from a corpus of numbered folders, without following includes."""
    files = materialize(read_corpus(tables.spark, tables.folder, options.ids))
    output = open_job_folder(tables.spark, options.output, "folders", options.ids).path
    for ftype in FILE_TYPES:
        extract_file_baskets(tables.spark, files, ftype, output, options.lenient)


def _mine(tables: Tables, options: Options) -> None:
    """Mine frequent itemsets and association rules from the baskets."""
    mine_rules(
        tables.spark,
        _baskets(tables, options),
        options.output,
        _threshold(options),
        options.min_confidence,
    )


def _build_graph(tables: Tables, options: Options) -> None:
    """Mine pairwise rules and write them as packages and associations."""
    mining_args = (
        to_itemsets(_baskets(tables, options)),
        options.output,
        _threshold(options),
        options.min_confidence,
    )
    if options.with_export:
        build_stored_graph(
            PackageGraph.load(tables), tables.read("associations"), *mining_args
        )
    else:
        mine_graph(*mining_args)


def _load_graph(tables: Tables, options: Options) -> None:
    """Load the exported package graph into clean tables, and print its data quality issues."""
    load_graph(
        PackageGraph.load(tables), tables.read("associations"), options.output
    ).show(truncate=False)


def _export_graph(tables: Tables, options: Options) -> None:
    """Write the package graph as CSV files for a graph database."""
    path = (Folder(tables.spark, options.output) / "graph_files").path
    write_graph_files(PackageGraph.load(tables), tables.read("associations"), path)


def _infer(tables: Tables, options: Options) -> None:
    """Infer each project's environment as a Dockerfile, install commands or metadata."""
    projects = tables.read("projects")
    source_files = tables.read_spread("source_files")
    _run_inference(projects, source_files, options.output, tables, options)


def _containerize(tables: Tables, options: Options) -> None:
    """Write a Dockerfile for each project, or the reason one cannot be generated."""
    projects = tables.read("projects")
    source_files = tables.read_spread("source_files")
    containerize_projects(
        projects,
        source_files,
        _load_knowledge_base(tables, options),
        options.output,
        options.recover_imports,
    )


def _run_all(tables: Tables, options: Options) -> None:
    """Run extraction, mining and inference end to end."""
    mining_args = _threshold(options), options.min_confidence
    corpus_to_dockerfiles(
        tables,
        options.output,
        *mining_args,
        _ecosystems(options),
        options.recover_imports,
    )


def _stream(tables: Tables, options: Options) -> None:
    """Update a result incrementally as files arrive in the input tables."""
    stream_args = (
        (_ecosystems(options), options.recover_imports)
        if options.name == "inference"
        else ()
    )
    STREAMS[options.name](tables.spark, options.output, *stream_args).follow(
        tables, options.interval
    ).awaitTermination()


def _query(tables: Tables, options: Options) -> None:
    """Run a predefined query and write the result as Parquet to a subfolder named after it."""
    query = all_queries()[options.name]
    (Folder(tables.spark, options.output) / options.name).table(
        lambda: query(tables.spark, tables.folder)
    )


def _show(tables: Tables, options: Options) -> None:
    """Print the inferred environment of a single Python file or folder."""
    spark = tables.spark
    path = Path(options.path).resolve()
    if not path.exists():
        sys.exit(f"{path} does not exist")
    # Use a relative path because Docker resolves COPY sources against the build context.
    relative_path = os.path.relpath(path)
    project_row = (
        1,
        relative_path,
        options.language,
        options.cmd,
        options.format,
        options.only,
        None,
    )
    projects = spark.createDataFrame([project_row], SCHEMAS["projects"])
    raw_files = read_source_files(
        projects.withColumn("project_path", lit(path.name)), f"file:{path.parent}"
    )
    source_files = raw_files.withColumn(
        "file_path", overlay("file_path", lit(relative_path), 1, len(path.name))
    )
    result = _run_inference(
        projects, source_files, scratch_path(spark), tables, options
    ).first()
    if result.error:
        sys.exit(f"{path} needs an unsupported {result.error}")
    print(result.output_text.removesuffix("\n"))


def _parser() -> argparse.ArgumentParser:
    output, crawling, baskets, mining, lookup, recovery, targets = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    output.add_argument(
        "--output",
        required=True,
        help="a new folder, or that of a stopped run to resume it",
    )
    manifest_group = crawling.add_mutually_exclusive_group()
    manifest_group.add_argument(
        "--manifests",
        help="a folder of CSV manifests to read instead of the manifest_rows table",
    )
    manifest_group.add_argument(
        "--manifest",
        action="append",
        type=_parse_typed_path,
        metavar="FTYPE=PATH",
        help="a plain CSV file",
    )
    crawling.add_argument("--base-url", default=DEFAULT_BASE_URL)
    baskets.add_argument(
        "--baskets",
        help="basket text lines to read instead of the install_baskets table",
    )
    mining.add_argument("--min-count", type=int, default=DEFAULT_THRESHOLD.min_count)
    mining.add_argument(
        "--min-support", type=float, default=DEFAULT_THRESHOLD.min_support
    )
    mining.add_argument("--min-confidence", type=float, default=DEFAULT_MIN_CONFIDENCE)
    lookup.add_argument(
        "--graph",
        help="the output of load-graph, build-graph or both, to use instead of the export",
    )
    lookup.add_argument(
        "--only-strong",
        action="store_true",
        help="follow only associations that stand out",
    )
    lookup.add_argument(
        "--whole-segments",
        action="store_true",
        help="match provided modules only up to a dot",
    )
    recovery.add_argument(
        "--recover-imports",
        action="store_true",
        help="also read imports from Python 2 files",
    )
    targets.add_argument(
        "--image",
        type=_parse_image,
        help="the base image of the language python, as NAME:VERSION",
    )
    targets.add_argument(
        "--ecosystems",
        type=_load_ecosystems_file,
        help="a JSON file of further systems and languages",
    )

    parser = argparse.ArgumentParser(
        prog="stackmine",
        description="Mine package dependencies and infer environments.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str,
        handler: Callable,
        *parents: argparse.ArgumentParser,
        tables_help: str = "the folder of the input tables",
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        job.add_argument("--tables", required=True, help=tables_help)
        job.add_argument(
            "--verbose", action="store_true", help="log each stage to standard error"
        )
        job.set_defaults(run=handler)
        return job

    crawl = add_job("crawl", _crawl, output, crawling)
    crawl.add_argument(
        "--as-folders",
        action="store_true",
        help="also write the files into numbered folders",
    )
    add_job("recrawl", _recrawl, output, crawling, mining)
    extract = add_job("extract", _extract, output)
    extract.add_argument(
        "--files", help="the files of a crawl to read instead of the build_files table"
    )
    folders = add_job(
        "extract-folders",
        _extract_folders,
        output,
        tables_help="the root of the numbered folders",
    )
    folders.add_argument(
        "--ids",
        type=_parse_id_range,
        metavar="FIRST:LAST",
        help="the folders to try, instead of listing",
    )
    for job in (extract, folders):
        job.add_argument(
            "--lenient",
            action="store_true",
            help="also accept sudo, pip3, apt and the like",
        )
    add_job("mine", _mine, output, baskets, mining)
    build = add_job("build-graph", _build_graph, output, baskets, mining)
    build.add_argument(
        "--with-export",
        action="store_true",
        help="also load the exported graph, and merge the two",
    )
    add_job("load-graph", _load_graph, output)
    add_job("export-graph", _export_graph, output)
    add_job("infer", _infer, output, lookup, recovery, targets)
    add_job("containerize", _containerize, output, lookup, recovery, targets)
    add_job("all", _run_all, output, mining, recovery, targets)
    stream = add_job("stream", _stream, output, recovery, targets)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it the stream ends once it has caught up",
    )
    query = add_job("query", _query, output)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:29}{query_fn.__doc__}" for name, query_fn in all_queries().items()
    )
    show = add_job("show", _show, lookup, recovery, targets)
    show.add_argument("path", nargs="?", default=".")
    show.add_argument("--language", help="python, or one that --ecosystems adds")
    show.add_argument("--format", choices=OUTPUT_FORMATS)
    show.add_argument(
        "--only",
        choices=RULE_FLAGS,
        help="follow only module dependencies or only associations",
    )
    show.add_argument(
        "--cmd",
        nargs=argparse.REMAINDER,
        help="the container's command; takes the rest of the line",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    if options.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("stackmine").setLevel(logging.INFO)
    try:
        options.run(
            Tables(SparkSession.getActiveSession() or build_session(), options.tables),
            options,
        )
    except (AnalysisException, FileExistsError, FileNotFoundError) as error:
        sys.exit(str(error))
