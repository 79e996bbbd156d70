"""Applies one release in a process of its own: python first_release.py <landing root> <warehouse root> <prefix> <landing dir>."""

import sys

from pyspark.sql import SparkSession

from tablefeed.plans import refresh, zones

if __name__ == "__main__":
    root, warehouse, prefix, landing_dir = sys.argv[1:]
    spark = (
        SparkSession.builder.master("local[2]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.checkpoint.dir", f"{warehouse}/work")
        .getOrCreate()
    )
    refresh.refresh_dataset(spark, zones.Warehouse(warehouse, prefix), root, "terms", landing_dir)
