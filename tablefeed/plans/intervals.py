"""The history of every delivered record as intervals of unchanged values.

For each key and column of a table, one interval spans the releases in which the value stayed the same. Intervals
that still hold are stored apart from closed ones: adding releases reads and rewrites only the open intervals of
their datasets and adds closed ones beside those written before, which are never touched again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablefeed.operators import routing as rt
from tablefeed.plans.history import KEYED_KEY, keyed_elements, merge_keyed, with_release
from tablefeed.plans.journal import Journal
from tablefeed.plans.load import FeedLoad, dataset_of, release_of
from tablefeed.session import broadcast_if_small

CELL = [*KEYED_KEY, "column_name"]
INTERVALS = "dataset string, table_name string, key_value string, column_name string, value string, from_dir string, to_dir string"


class RecordHistory:
    """Intervals under ``folder``, which every run that adds releases shares."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.journal = Journal(f"{self.folder}/_added")

    @property
    def state(self) -> dict[str, dict]:
        """Per dataset: the releases added, the generations that hold its closed intervals and the one that holds its open ones."""
        return (self.journal.latest() or {"datasets": {}})["datasets"]

    def releases(self) -> list[str]:
        """The landing directories added so far."""
        return sorted(r for known in self.state.values() for r in known["releases"])

    def intervals(self) -> DataFrame:
        """All intervals: ``from_dir`` is the first release with the value, ``to_dir`` the table's next one after the last, NULL while it holds."""
        return self._stored(lambda known: known["generations"], False).unionByName(self._stored(lambda known: [known["open"]], True))

    def values_at(self, landing_dir: str) -> DataFrame:
        """Every value that the dataset of ``landing_dir`` held after that release."""
        release = landing_dir.rstrip("/").split("/")[-1]
        held = (release_of(F.col("from_dir")) <= release) & (F.col("to_dir").isNull() | (release_of(F.col("to_dir")) > release))
        return self.intervals().where((F.col("dataset") == dataset_of(F.lit(landing_dir.rstrip("/")))) & held)

    def _stored(self, generations, still_open: bool) -> DataFrame:
        """The open or closed intervals of the generations that ``generations`` names for each dataset."""
        if not self.state:
            return self.spark.createDataFrame([], INTERVALS)
        stored = self.spark.read.schema(f"{INTERVALS}, generation string, delivered string, still_open boolean").parquet(f"{self.folder}/intervals")
        own = F.lit(False)
        for dataset, known in self.state.items():
            own |= (F.col("delivered") == dataset) & F.col("generation").isin(generations(known))
        return stored.where(own & (F.col("still_open") == still_open)).drop("generation", "delivered", "still_open")

    def add(self, load: FeedLoad) -> list[str]:
        """Add the releases of ``load`` that are new, all in one job, and return them.

        Raises ValueError for a release dated before one that its dataset's history already has: closed
        intervals would change, so such a history has to be built again in another folder.
        """
        state = self.state
        found = with_release(load.members.select("landing_dir").distinct()).collect()
        pending = [r for r in found if r.landing_dir not in state.get(r.dataset, {"releases": []})["releases"]]
        for r in pending:
            last = max((d.split("/")[-1] for d in state.get(r.dataset, {"releases": []})["releases"]), default="")
            if r.release <= last:
                raise ValueError(f"{r.landing_dir} is older than the history, which reaches {last}")
        if not pending:
            return []
        dirs, datasets = sorted(r.landing_dir for r in pending), sorted({r.dataset for r in pending})
        generation = uuid.uuid4().hex[:16]
        held = self._stored(lambda known: [known["open"]], True).where(F.col("dataset").isin(datasets))
        runs = extended(held, load, dirs).withColumn("delivered", F.col("dataset")).withColumn("still_open", F.col("to_dir").isNull())
        runs.write.mode("errorifexists").partitionBy("delivered", "still_open").parquet(f"{self.folder}/intervals/generation={generation}")
        for dataset in datasets:
            known = state.get(dataset, {"releases": [], "generations": []})
            added = [r.landing_dir for r in pending if r.dataset == dataset]
            state[dataset] = {"releases": sorted(known["releases"] + added), "generations": [*known["generations"], generation], "open": generation}
        self.journal.append(datasets=state)
        return dirs


def extended(held: DataFrame, load: FeedLoad, landing_dirs: list[str]) -> DataFrame:
    """The open intervals ``held``, carried through newer releases of ``load``, and those that begin in them.

    A table's releases are those that delivered a loadable member of it; others end nothing.
    """
    table = ["dataset", "table_name"]
    loaded = load.members.where((F.col("status") == "loaded") & F.col("landing_dir").isin(landing_dirs))
    ordered = Window.partitionBy(*table).orderBy("release")
    releases = with_release(loaded.select(*rt.TABLE_KEY).distinct()).select(*table, "landing_dir", F.row_number().over(ordered).alias("n"))
    releases = broadcast_if_small(releases)

    # The last element of each key in each release; repeats of a key merge inside each task first.
    last = merge_keyed(keyed_elements(load, landing_dirs), [*KEYED_KEY, "landing_dir"]).join(releases, [*table, "landing_dir"])
    cells = last.select(*KEYED_KEY, "n", F.col("landing_dir").alias("from_dir"), F.explode(F.arrays_zip("columns", "row")).alias("c"))
    cells = cells.select(*KEYED_KEY, F.col("c.columns").alias("column_name"), F.col("c.row").alias("value"), "from_dir", "n")
    # What held before the first new release counts as release 0.
    cells = cells.where(F.col("value").isNotNull()).unionByName(held.select(*CELL, "value", "from_dir", F.lit(0).alias("n")))

    by_cell = Window.partitionBy(*CELL).orderBy("n")
    same = (F.lag("value").over(by_cell) == F.col("value")) & (F.lag("n").over(by_cell) == F.col("n") - 1)
    numbered = cells.withColumn("begins", (~F.coalesce(same, F.lit(False))).cast("int")).withColumn("run", F.sum("begins").over(by_cell))
    runs = numbered.groupBy(*CELL, "run").agg(F.first("value").alias("value"), F.min_by("from_dir", "n").alias("from_dir"), (F.max("n") + 1).alias("n"))
    following = releases.select(*table, "n", F.col("landing_dir").alias("to_dir"))
    return runs.join(following, [*table, "n"], "left").select(*CELL, "value", "from_dir", "to_dir")
