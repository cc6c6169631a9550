"""Queries that extract installed packages from the stored Dockerfiles and requirements files."""

from pyspark.sql import DataFrame, SparkSession

from stackmine.operators import (
    crawl,
    extraction,
    includes,
    nested_installs,
    registry,
    reports,
)
from stackmine.operators.extraction import DOCKERFILE, REQUIREMENTS
from stackmine.plans import extraction as jobs
from stackmine.queries import graph
from stackmine.sources.scratch import scratch_folder, scratch_path
from stackmine.sources.tables import Tables


def _read_build_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read_spread("build_files")


def _parse_corpus(spark: SparkSession, data_dir: str, *keep: str) -> jobs.ParsedCorpus:
    fetch_log = Tables(spark, data_dir).read("fetch_log")
    return jobs.parse_with_includes(
        _read_build_files(spark, data_dir), fetch_log, scratch_folder(spark), keep
    )


def _load_expanded_mentions(
    spark: SparkSession, data_dir: str, *keep: str
) -> DataFrame:
    return includes.explode_expanded_mentions(
        includes.expand(*_parse_corpus(spark, data_dir, *keep))
    )


def docker_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ENV and RUN instructions from every Dockerfile."""
    return extraction.extract_docker_instructions(_read_build_files(spark, data_dir))


def env_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the variables set by each ENV instruction."""
    return extraction.extract_env_bindings(docker_instructions(spark, data_dir))


def shell_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each RUN instruction into simple commands, each a list of words."""
    return extraction.extract_shell_commands(docker_instructions(spark, data_dir))


def expand_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RUN commands with in-scope ENV variables expanded."""
    return extraction.expand_variables(_read_build_files(spark, data_dir))


def apt_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the apt packages that each Dockerfile installs."""
    return extraction.extract_apt_packages(_read_build_files(spark, data_dir))


def pip_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``pip install`` arguments from each Dockerfile, without options or version specifiers."""
    return extraction.extract_pip_packages(_read_build_files(spark, data_dir))


def requirement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the content lines from every requirements file."""
    return extraction.extract_requirement_lines(_read_build_files(spark, data_dir))


def requirement_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the packages, includes and editable installs from every requirements file."""
    return extraction.extract_requirement_packages(_read_build_files(spark, data_dir))


def classify_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each mention in both file types as a package, an include or a URL."""
    return extraction.classify_mentions(_read_build_files(spark, data_dir))


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the mentions into one ordered basket per file."""
    return extraction.build_baskets(classify_mentions(spark, data_dir))


def dockerfile_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one basket per Dockerfile as text lines, with includes left unexpanded."""
    return jobs.extract_file_baskets(
        spark, _read_build_files(spark, data_dir), DOCKERFILE, scratch_path(spark)
    )


def requirements_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one basket per requirements file as text lines, with includes left unexpanded."""
    return jobs.extract_file_baskets(
        spark, _read_build_files(spark, data_dir), REQUIREMENTS, scratch_path(spark)
    )


def merge_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the Dockerfile and requirements baskets into one dataset."""
    return extraction.merge_baskets(
        dockerfile_baskets(spark, data_dir), requirements_baskets(spark, data_dir)
    )


def lenient_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Dockerfile baskets that also accept variants such as ``sudo`` and ``pip3``, and report the extra matches."""
    return extraction.build_lenient_baskets(_read_build_files(spark, data_dir))


def nested_shell_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract installs anywhere in a RUN script, including in conditionals, groups, functions and substitutions."""
    return nested_installs.extract_nested_installs(_read_build_files(spark, data_dir))


def resolve_includes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each include one level deep, returning the target file or the failure reason."""
    contents = crawl.get_latest_contents(Tables(spark, data_dir).read("fetch_log"))
    return includes.resolve_includes(_read_build_files(spark, data_dir), contents)


def expand_includes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mentions of each file in order, with includes expanded recursively."""
    return _load_expanded_mentions(spark, data_dir).select(
        "file_id", "seq", "token", "source_url", "include_depth"
    )


def broken_includes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find includes, at any depth, whose target is missing, undecodable or an error page."""
    corpus = _parse_corpus(spark, data_dir)
    return includes.broken_includes(corpus.visits, corpus.fetched)


def extract_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full extraction pipeline, from the corpus to one basket dataset for mining."""
    return jobs.extract_baskets(
        _read_build_files(spark, data_dir),
        Tables(spark, data_dir).read("fetch_log"),
        scratch_path(spark),
    )


def append_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the Dockerfile baskets to the basket log in monthly batches."""
    store = jobs.BasketStore(spark, scratch_path(spark))
    store.create(Tables(spark, data_dir).read("install_baskets"))
    store.append_by_month(_read_build_files(spark, data_dir))
    return store.read()


def corpus_package_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how widely each package is installed, and whether it exists in the graph and the registry."""
    tables = Tables(spark, data_dir)
    snapshot = registry.registry_snapshot(tables.read_spread("registry_log"))
    return reports.corpus_package_usage(
        _load_expanded_mentions(spark, data_dir, "repo"),
        tables.read("packages"),
        snapshot,
    )


def dockerfile_apt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the apt packages required by each Dockerfile's pip packages, and which of them are missing."""
    tables = Tables(spark, data_dir)
    dockerfiles = extraction.filter_by_file_type(
        _read_build_files(spark, data_dir), DOCKERFILE
    )
    corpus = jobs.parse_with_includes(
        dockerfiles, tables.read("fetch_log"), scratch_folder(spark)
    )
    mentions = includes.explode_expanded_mentions(includes.expand(*corpus))
    return reports.audit_apt_packages(
        mentions, tables.read("packages"), graph.dependency_edges(spark, data_dir)
    )


def approx_package_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of repositories that install each package, per month and overall."""
    return reports.approx_package_reach(_read_build_files(spark, data_dir))
