"""The wide vehicle table and its inputs.

:class:`VehicleData` holds the vehicle view, the stacked bridge rows and the
configuration relations. :func:`build_full_vehicle` flattens them into the
97-column wide table; :func:`vehicle_fanout` counts its rows per vehicle
without building it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed import presets
from tablefeed.operators.joins import Arm, denormalize
from tablefeed.session import broadcast_if_small, is_small, tasks_for


@dataclass(frozen=True)
class VehicleData:
    """Inputs of the wide table.

    ``links`` has ``bridge``, ``vehicle_id`` and ``config_id``; ``relations``
    maps each relation name of :data:`tablefeed.presets.RELATIONS` to its
    DataFrame (``code_configs`` carries an ``arm`` column).
    """

    vehicles: DataFrame
    links: DataFrame
    relations: dict[str, DataFrame]
    _sized: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "VehicleData":
        def read(name: str) -> DataFrame:
            return spark.read.parquet(f"{data_dir}/{name}.parquet")

        return cls(read("vehicles"), read("vehicle_links"), {r: read(r) for r in presets.RELATIONS})

    def relation(self, spec: presets.ArmSpec) -> DataFrame:
        """The relation rows of one arm (the arm's slice of the shared code table)."""
        rel = self.relations[spec.relation]
        if spec.code_arm is not None:
            rel = rel.where(f"arm = '{spec.code_arm}'")
        return rel

    def bridge(self, spec: presets.ArmSpec) -> DataFrame:
        return self.links.where(f"bridge = '{spec.bridge}'")

    def by_vehicle(self, df: DataFrame) -> DataFrame:
        """The rows of ``df`` that have a vehicle id, spread by it over as many tasks as the bridge rows need.

        Frames spread by this method join and group by vehicle without moving rows again.
        """
        if "tasks" not in self._sized:
            self._sized["tasks"] = tasks_for(self.links)
        return df.where(F.col("vehicle_id").isNotNull()).repartition(self._sized["tasks"], "vehicle_id")

    def arm(self, spec: presets.ArmSpec, as_text: bool = False) -> Arm:
        """The arm's bridge rows and relation, keys as text when ``as_text``.

        Projections are given as SQL expression lists, so building the plan of
        the ten arms costs few calls into the JVM.
        """

        def key(c: str) -> str:
            return f"CAST({c} AS STRING)" if as_text else c

        links = self.bridge(spec).selectExpr(f"{key('vehicle_id')} AS link_key", f"{key('config_id')} AS config_key")
        rel = self.relation(spec).selectExpr(f"{key('id')} AS rel_key", *[f"`{src}` AS `{dst}`" for dst, src in spec.attributes])
        if spec.bridge not in self._sized:
            self._sized[spec.bridge] = is_small(rel)
        return Arm(links, rel, spec.config_column, broadcast=self._sized[spec.bridge])

    def stacked(self, specs: tuple[presets.ArmSpec, ...], as_text: bool = False) -> DataFrame:
        """The bridge rows of several arms as :func:`tablefeed.operators.joins.stack_links` gives them, from one scan."""
        column = F.create_map(*[F.lit(x) for s in specs for x in (s.bridge, s.config_column)])[F.col("bridge")]
        ids = [F.col(c).cast("string") if as_text else F.col(c) for c in ("vehicle_id", "config_id")]
        return self.links.where(F.col("bridge").isin([s.bridge for s in specs])).select(ids[0].alias("link_key"), column.alias("arm"), ids[1].alias("config_key"))

    def relation_ids(self) -> DataFrame:
        """``(bridge, id, copies)``: every configuration id of each bridge's relation
        with how many relation rows hold it, from one scan per relation and one
        aggregation. Relations have a fixed size."""
        parts = []
        by_relation: dict[str, list[presets.ArmSpec]] = {}
        for spec in presets.ARMS:
            by_relation.setdefault(spec.relation, []).append(spec)
        for name, specs in by_relation.items():
            rel = self.relations[name].where(F.col("id").isNotNull())
            coded = [s for s in specs if s.code_arm is not None]
            if coded:
                bridge = F.create_map(*[x for s in coded for x in (F.lit(s.code_arm), F.lit(s.bridge))])[F.col("arm")]
            else:
                bridge = F.lit(specs[0].bridge)
            parts.append(rel.select(bridge.alias("bridge"), "id").where(F.col("bridge").isNotNull()))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.groupBy("bridge", "id").agg(F.count(F.lit(1)).alias("copies"))


def root_frame(vehicles: DataFrame) -> DataFrame:
    """The root columns of the wide table, renamed and in order."""
    return vehicles.selectExpr(*[f"`{src}` AS `{dst}`" for dst, src in presets.ROOT_COLUMNS])


def build_full_vehicle(data: VehicleData, arms: tuple[presets.ArmSpec, ...] = presets.ARMS,
                       columns: list[str] | None = None, as_text: bool = False) -> DataFrame:
    """Each vehicle with every combination of its bridged configurations.

    With ``as_text`` the bridge and relation keys are compared as text (as
    loaded feed tables hold them); the root key is cast to text for the joins
    only.
    """
    root = root_frame(data.vehicles)
    key = "VEHICLEID"
    if as_text:
        root = root.selectExpr("*", "CAST(VEHICLEID AS STRING) AS __root_key")
        key = "__root_key"
    wide = denormalize(root, key, [data.arm(s, as_text) for s in arms], links=data.stacked(arms, as_text))
    return wide.select(*(columns or presets.wide_columns(arms)))


def vehicle_fanout(data: VehicleData) -> DataFrame:
    """``(vehicle_id, wide_rows)``: rows each vehicle contributes to the wide table.

    Per bridge a link contributes max(1, relation rows with its config id);
    a vehicle's rows are the product over bridges of max(1, its entries). One
    aggregation per vehicle keeps ten conditional sums, in tasks of a bounded
    number of bridge rows; the product is taken on its output, which is
    already partitioned by vehicle for the join with the vehicle view.
    """
    copies = broadcast_if_small(data.relation_ids().select("bridge", F.col("id").alias("config_id"), "copies"))
    links = data.by_vehicle(data.links.select("bridge", "vehicle_id", "config_id"))
    weight = F.greatest(F.coalesce("copies", F.lit(0)), F.lit(1))
    sums = [F.sum(F.when(F.col("bridge") == a.bridge, weight)).alias(f"e{i}") for i, a in enumerate(presets.ARMS)]
    per_vehicle = links.join(copies, ["bridge", "config_id"], "left").groupBy("vehicle_id").agg(*sums)
    product = F.lit(1).cast("long")
    for i in range(len(presets.ARMS)):
        product = product * F.coalesce(F.col(f"e{i}"), F.lit(1))
    per_vehicle = per_vehicle.select("vehicle_id", product.alias("wide_rows"))
    return (
        data.vehicles.select("vehicle_id")
        .join(per_vehicle, "vehicle_id", "left")
        .select("vehicle_id", F.coalesce("wide_rows", F.lit(1)).cast("long").alias("wide_rows"))
    )


def full_vehicle_diff(old: DataFrame, new: DataFrame, key: str = "VEHICLEID") -> DataFrame:
    """Per vehicle whose multiset of wide rows differs between ``old`` and
    ``new``: both row counts and the rows added and removed (by multiplicity).

    Both tables are stacked with a tag and grouped by vehicle and row once. A row
    stands there as 128 bits of hashes over its values and over which of them are
    NULL, so rows of 97 columns are neither shuffled nor held in memory.
    """
    values = [F.col(c) for c in old.columns] + [F.col(c).isNull() for c in old.columns]
    row = F.xxhash64(*values).alias("__a"), F.xxhash64(F.lit(1), *values).alias("__b")
    tagged = old.select(key, *row, F.lit(1).alias("__old"), F.lit(0).alias("__new")).unionByName(
        new.select(key, *row, F.lit(0).alias("__old"), F.lit(1).alias("__new"))
    )
    per_row = tagged.groupBy(key, "__a", "__b").agg(F.sum("__old").alias("o"), F.sum("__new").alias("n"))
    per_vehicle = per_row.groupBy(key).agg(
        F.sum("o").alias("old_rows"),
        F.sum("n").alias("new_rows"),
        F.sum(F.greatest(F.col("n") - F.col("o"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("o") - F.col("n"), F.lit(0))).alias("removed"),
    )
    return per_vehicle.where((F.col("added") > 0) | (F.col("removed") > 0)).select(
        F.col(key).alias("vehicle_id"), *[F.col(c).cast("long").alias(c) for c in ("old_rows", "new_rows", "added", "removed")]
    )


# SQL (DuckDB) over the input tables stating what the functions above return.
VEHICLE_FANOUT_SQL = """
WITH rel AS (
    SELECT 'VehicleToBedConfig' AS bridge, id FROM bed_configs
    UNION ALL SELECT 'VehicleToBodyStyleConfig', id FROM body_style_configs
    UNION ALL SELECT 'VehicleToBrakeConfig', id FROM brake_configs
    UNION ALL SELECT 'VehicleToEngineConfig', id FROM engine_configs
    UNION ALL SELECT 'VehicleToSpringTypeConfig', id FROM spring_configs
    UNION ALL SELECT 'VehicleToTransmission', id FROM transmissions
    UNION ALL SELECT 'VehicleToDriveType', id FROM code_configs WHERE arm = 'drive'
    UNION ALL SELECT 'VehicleToMfrBodyCode', id FROM code_configs WHERE arm = 'mfr_body_code'
    UNION ALL SELECT 'VehicleToWheelBase', id FROM code_configs WHERE arm = 'wheel_base'
    UNION ALL SELECT 'VehicleToSteeringConfig', id FROM code_configs WHERE arm = 'steering'),
copies AS (SELECT bridge, id, count(*) AS n FROM rel WHERE id IS NOT NULL GROUP BY bridge, id),
entries AS (
    SELECT l.vehicle_id, l.bridge, sum(greatest(1, coalesce(c.n, 0))) AS e
    FROM vehicle_links l LEFT JOIN copies c ON c.bridge = l.bridge AND c.id = l.config_id
    WHERE l.vehicle_id IS NOT NULL
    GROUP BY l.vehicle_id, l.bridge)
SELECT v.vehicle_id, CAST(coalesce(product(greatest(1, e.e)), 1) AS BIGINT) AS wide_rows
FROM vehicles v LEFT JOIN entries e ON e.vehicle_id = v.vehicle_id
GROUP BY v.vehicle_id
"""


def _wide_sql() -> str:
    """The wide table as a plain left-deep chain of left joins (root, then each
    bridge, then its relation), in the published column order."""
    select = [f"r.{src} AS {dst}" for dst, src in presets.ROOT_COLUMNS]
    joins = []
    by_column = {}
    for i, a in enumerate(presets.ARMS):
        by_column[a.config_column] = f"b{i}.config_id"
        for dst, src in a.attributes:
            by_column[dst] = f"d{i}.{src}"
        rel = a.relation if a.code_arm is None else f"(SELECT * FROM code_configs WHERE arm = '{a.code_arm}')"
        joins.append(f"LEFT JOIN (SELECT * FROM vehicle_links WHERE bridge = '{a.bridge}') b{i} ON b{i}.vehicle_id = r.vehicle_id")
        joins.append(f"LEFT JOIN {rel} d{i} ON d{i}.id = b{i}.config_id")
    select = [s for s in select] + [f"{by_column[c]} AS {c}" for c in presets.FULL_VEHICLE_COLUMNS[len(presets.ROOT_COLUMNS):]]
    return "SELECT " + ", ".join(select) + " FROM vehicles r " + " ".join(joins)


BUILD_FULL_VEHICLE_SQL = _wide_sql()


def _null_profile_sql() -> str:
    """NULL counts per wide-table column, from one aggregation over the wide SQL."""
    cols = presets.FULL_VEHICLE_COLUMNS
    counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n{i}" for i, c in enumerate(cols))
    rows = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, total AS rows, n{i} AS nulls FROM agg"
        for i, c in enumerate(cols)
    )
    return f"WITH wide AS ({BUILD_FULL_VEHICLE_SQL}), agg AS (SELECT count(*) AS total, {counts} FROM wide) {rows}"


FULL_VEHICLE_NULL_PROFILE_SQL = _null_profile_sql()
