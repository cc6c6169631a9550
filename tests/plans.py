"""Helpers for inspecting Spark physical plans and execution metrics."""

from pyspark.sql.functions import spark_partition_id

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def executed_plan_nodes(df):
    """Fully evaluate ``df`` and return the nodes of its final physical plan."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    nodes = [execution.executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


def count_shuffled_rows(df, column=""):
    """Count the rows written by all shuffles, or only by those whose schema contains ``column``."""
    shuffles = [
        node for node in executed_plan_nodes(df) if node.nodeName() == "Exchange"
    ]
    matching_shuffles = [
        node for node in shuffles if column in node.schema().catalogString()
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_shuffles
    )


def partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
