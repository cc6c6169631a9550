from pyspark.sql.functions import col, raise_error, when

from stackmine.functions import dockerfile, shell
from tests.compare import assert_same_rows


def _fail_on_marker(parse, marker):
    """Wrap a parsing function so that it raises an error when its input contains ``marker``."""
    return lambda text: when(
        text.contains(marker), raise_error("parsed for nothing")
    ).otherwise(parse(text))


def test_skips_parsing_instructions_that_cannot_affect_installs(spark, monkeypatch):
    monkeypatch.setattr(
        shell, "split_commands", _fail_on_marker(shell.split_commands, "idle")
    )
    monkeypatch.setattr(
        dockerfile, "env_pairs", _fail_on_marker(dockerfile.env_pairs, "idle")
    )
    expected = {
        "ENV A=idle\nRUN echo idle\nRUN pip install a": ["a"],
        "RUN pip i'ns'\"t\"a\\ll b\nRUN apt-get ins\\\ntall c": ["b", "c"],
        "ENV A=ins B=tall\nRUN echo idle\nRUN pip $A$B d": ["d"],
        "RUN echo idle": [],
    }
    files = spark.createDataFrame([(text,) for text in expected], "text string")
    assert_same_rows(
        files.select("text", dockerfile.mentions(col("text"))["mention"]),
        expected.items(),
    )


def test_splits_simple_scripts_without_full_grammar(spark, monkeypatch):
    monkeypatch.setattr(
        shell, "_is_well_formed", _fail_on_marker(shell._is_well_formed, "simple")
    )
    expected = {
        "(simple  a)&&b\t-c | d; ; then e&": [
            ["simple", "a"],
            ["b", "-c"],
            ["d"],
            ["e"],
        ],
        "a 2>&1; b": [["a"], ["b"]],
        "a # b; c": [["a"]],
        "a\\;b ';'": [["a;b", ";"]],
        'a "b': None,
        "": [],
        None: None,
    }
    scripts = spark.createDataFrame([(script,) for script in expected], "script string")
    assert_same_rows(
        scripts.select("script", shell.split_commands(col("script"))), expected.items()
    )
