"""Publishing warehouse tables to an external relational database over JDBC, for BI tools.

Each table is written with ``mode('overwrite')`` and ``truncate`` so the target keeps its grants and
indexes; writes run in parallel from the executors, ``numPartitions`` capping the connections.
The JDBC driver of the target database must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

GOLD_TABLES = ["fato_bolsa", "bolsistas", "instituicoes", "calendario"]


def publish_jdbc(spark: SparkSession, url: str, properties: dict[str, str], layer: str = "gold",
                 tables: list[str] | None = None, target_schema: str | None = None,
                 num_partitions: int = 8) -> dict[str, int]:
    """Overwrite each catalogue table ``layer.<name>`` in the database at ``url``; returns rows sent."""
    sent = {}
    for name in tables or GOLD_TABLES:
        df = spark.table(f"{layer}.{name}")
        target = f"{target_schema}.{name}" if target_schema else name
        (
            df.repartition(num_partitions).write.mode("overwrite")
            .option("truncate", "true")
            .option("numPartitions", num_partitions)
            .jdbc(url, target, properties=properties)
        )
        sent[name] = spark.table(f"{layer}.{name}").count()
    return sent
