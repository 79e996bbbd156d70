"""Members split once, however often they are delivered.

Most members of a release repeat the one before. :class:`ParsedMembers` keeps the split
rows of every text it has seen under the text's digest, so that a later load only reads
such a member to recognise it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.operators.elements import PARSED_FIELDS, parse_members
from tablefeed.session import new_work_dir
from tablefeed.sources.archives import filesystem


class ParsedMembers:
    """Split rows of member texts under ``folder``, which all loads that share them name.

    Each load adds one generation: first its rows, then the digests that make them known. A load that
    stops in between leaves rows that no later load sees.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _empty(self, element_text: str) -> bool:
        filesys, path = filesystem(f"{self.folder}/{element_text}/known")
        return filesys.get_file_info(path).type.name == "NotFound"

    def _known(self, element_text: str) -> DataFrame:
        """The generation that holds each known text. Loads that ran side by side may both have added one."""
        if self._empty(element_text):
            return self.spark.createDataFrame([], "digest string, generation string")
        stored = self.spark.read.schema("digest string, generation string").parquet(f"{self.folder}/{element_text}/known")
        return stored.groupBy("digest").agg(F.min("generation").alias("generation"))

    def parse(self, members: DataFrame, element_text: str = "rejects") -> DataFrame:
        """What :func:`tablefeed.operators.elements.parse_members` returns for ``members``; only texts not seen before are split."""
        about = [c for c in members.columns if c != "content"]
        marked = members.withColumn("digest", F.coalesce(F.sha2("content", 256), F.lit("")))
        path = new_work_dir(self.spark, "digests")
        marked.drop("content").write.parquet(path)
        listed = self.spark.read.parquet(path)
        unseen = listed.select("digest").distinct().join(self._known(element_text), "digest", "left_anti")
        unseen.write.parquet(f"{path}-unseen")
        unseen = self.spark.read.parquet(f"{path}-unseen")
        folder = f"{self.folder}/{element_text}"
        if self._empty(element_text) or not unseen.isEmpty():
            generation = f"generation={uuid.uuid4().hex[:16]}"
            texts = marked.join(unseen, "digest", "left_semi").select("digest", "content").dropDuplicates(["digest"])
            parse_members(texts, element_text).write.parquet(f"{folder}/rows/{generation}")
            unseen.write.parquet(f"{folder}/known/{generation}")
        stored = T.StructType([T.StructField("digest", T.StringType()), *PARSED_FIELDS, T.StructField("generation", T.StringType())])
        rows = self.spark.read.schema(stored).parquet(f"{folder}/rows")
        found = listed.join(self._known(element_text), "digest").join(rows, ["digest", "generation"])
        return found.select(*about, *[f.name for f in PARSED_FIELDS])
