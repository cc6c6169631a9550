from stackmine.ecosystems import Ecosystems, PackageSystem
from stackmine.operators import rendering
from tests.compare import assert_same_rows
from tests.plans import NO_BROADCAST_CONF, count_shuffled_rows

ECOSYSTEMS_WITH_CONDA = Ecosystems(
    {"conda": PackageSystem("conda", [], setup_args=["init"], trusted=True)}
)
# The package name containing quotes and a newline is synthetic test data.
PACKAGES = [("pip", 'a"],["\n', "1"), ("conda", "b", None), ("apt", "é", "2")]


def _plans(spark):
    schema = (
        "project_id bigint, project_path string, lang string, cmd array<string>, "
        "packages array<struct<pkg_system: string, install_name: string, version: string>>"
    )
    return spark.createDataFrame(
        [(0, "a.py", "python", None, PACKAGES), (1, "b/", "python", ["go"], [])], schema
    )


def _count_higher_order_functions(df):
    """Count the higher-order functions in the optimized plan, excluding filters on ``cmd``. Each is an interpreted pass over an array."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan.count("lambdafunction(") - plan.count("filter(cmd#")


def test_install_commands_are_rendered_in_single_pass_over_packages(spark):
    result_df = rendering.render_install_commands(
        _plans(spark), ";", ECOSYSTEMS_WITH_CONDA
    )
    expected_commands = (
        'apt-get update;conda init;pip install a"],["\n;conda b;apt-get install -y é'
    )
    assert_same_rows(result_df, [(0, expected_commands), (1, "")])
    # One iterates over the packages, the other two over the package systems.
    assert _count_higher_order_functions(result_df) == 3


def test_summary_compares_names_per_project_without_shuffling_individual_names(
    spark, settings
):
    """Project 0 imports every second package by name. In project 1, each name is shared by two packages."""
    settings(NO_BROADCAST_CONF)
    packages_expr = (
        "array(named_struct('install_name', 'a', 'is_transitive', true)) AS packages"
    )
    plans_df = spark.range(3).selectExpr("id AS project_id", packages_expr)
    imports_df = spark.range(0, 200, 2).selectExpr(
        "id div 100 AS project_id", "string(id) AS module_name"
    )
    name_expr = "string(if(id < 100, id, id div 2)) AS install_name"
    direct_deps_df = spark.range(200).selectExpr(
        "id div 100 AS project_id", "id AS pkg_key", name_expr, "id != 1 AS from_graph"
    )
    summary_df = rendering.inference_summary(plans_df, imports_df, direct_deps_df)
    assert_same_rows(
        summary_df.select("project_id", "n_name_resolutions"),
        [(0, 49), (1, 100), (2, 0)],
    )
    assert count_shuffled_rows(summary_df) < 20


def test_dockerfile_is_rendered_in_single_pass_over_packages(spark):
    result_df = rendering.render_dockerfiles(_plans(spark), ECOSYSTEMS_WITH_CONDA)
    expected_dockerfile = (
        "FROM python:2.7.13\nCOPY a.py /a.py\n"
        'RUN ["apt-get","update"]\nRUN ["conda","init"]\n'
        'RUN ["pip","install","a\\"],[\\"\\n"]\nRUN ["conda","b"]\nRUN ["apt-get","install","-y","é"]\n'
        'CMD ["python","/a.py"]\n'
    )
    assert_same_rows(
        result_df,
        [
            (0, 3, expected_dockerfile),
            (1, 0, 'FROM python:2.7.13\nCOPY b /b\nCMD ["go"]\n'),
        ],
    )
    # One iterates over the packages, the other three over the package systems and the COPY paths.
    assert _count_higher_order_functions(result_df) == 4


def test_install_steps_are_built_without_higher_order_function_over_packages(spark):
    result_df = rendering.install_steps(_plans(spark), ECOSYSTEMS_WITH_CONDA)
    special_char_name = PACKAGES[0][1]
    expected_steps = [
        ("apt-get", ["update"], ["update"]),
        ("conda", ["init"], ["init"]),
        ("pip", ["install", special_char_name], ["install", f"{special_char_name}==1"]),
        ("conda", ["b"], ["b"]),
        ("apt-get", ["install", "-y", "é"], ["install", "-y", "é=2"]),
    ]
    assert_same_rows(
        result_df,
        [(0, step_no, *step) for step_no, step in enumerate(expected_steps, 1)],
    )
    # Both iterate over the package systems.
    assert _count_higher_order_functions(result_df) == 2
