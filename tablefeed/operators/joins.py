"""Left joins, bridge lookups and the fold of bridge arms onto a root.

A single arm joins its bridge to its configuration relation first
(``bridge ⟕ relation``) and only then to the root. Because the second
condition uses only bridge and relation columns, this equals the left-deep
``(root ⟕ bridge) ⟕ relation``. Several arms are folded from short arrays: the
config ids of all bridges are gathered per root key and joined to the root
once, then unfolded arm by arm against broadcast relations, so the growing
result is neither sorted nor shuffled. Nothing is de-duplicated: every
combination of a root row's entries is kept.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.session import broadcast_if_small, is_small


def left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Single-key left outer equi-join: unmatched left rows are NULL-padded and
    NULL keys never match."""
    return left.join(right, left[left_key] == right[right_key], "left")


@dataclass(frozen=True)
class Arm:
    """One arm's data.

    ``links`` has columns ``link_key`` (root key) and ``config_key``;
    ``relation`` has ``rel_key`` and the attribute columns already named as
    in the output. ``config_column`` names the output column of the bridge's
    config id.
    """

    links: DataFrame
    relation: DataFrame
    config_column: str
    broadcast: bool | None = None  # None: check the relation's size when joining

    @property
    def attributes(self) -> list[str]:
        return [c for c in self.relation.columns if c != "rel_key"]


def arm_entries(arm: Arm, tag: str) -> DataFrame:
    """Per root key, one entry per (bridge row, matching relation row); a bridge
    row without a match keeps its config id with NULL attributes."""
    if arm.broadcast is None:
        rel = broadcast_if_small(arm.relation)
    else:
        rel = F.broadcast(arm.relation) if arm.broadcast else arm.relation
    joined = arm.links.join(rel, arm.links["config_key"] == rel["rel_key"], "left")
    return joined.selectExpr(f"link_key AS `{tag}`", f"config_key AS `{arm.config_column}`", *[f"`{c}`" for c in arm.attributes])


def bridge_lookup(root: DataFrame, root_key: str, arm: Arm, tag: str = "__arm0") -> DataFrame:
    """Root rows with their entries of one arm; a root row with no bridge row
    keeps one row with NULL config id and attributes."""
    entries = arm_entries(arm, tag)
    return root.join(entries, root[root_key] == entries[tag], "left").drop(tag)


def stack_links(arms: list[Arm]) -> DataFrame:
    """The bridge rows of all arms as ``(link_key, arm, config_key)``, where ``arm`` is the arm's config column."""
    kinds = {arm.links.schema["config_key"].dataType for arm in arms}
    key = F.col("config_key") if len(kinds) == 1 else F.col("config_key").cast("string")
    return reduce(DataFrame.union, [arm.links.select("link_key", F.lit(arm.config_column).alias("arm"), key.alias("config_key")) for arm in arms])


def gather_entries(links: DataFrame, arms: list[Arm]) -> DataFrame:
    """``(__key, __entries0, __entries1, ...)``: per root key, the config ids of each arm's bridge rows as an array.

    NULL root keys are left out, since they match nothing. Ids stand in structs, so that NULL ids are kept.
    """
    spread = links.where("link_key IS NOT NULL").repartition("link_key")
    id_of = F.struct(F.col("config_key").alias("id"))
    return spread.groupBy(F.col("link_key").alias("__key")).agg(
        *[F.collect_list(F.when(F.col("arm") == arm.config_column, id_of)).alias(f"__entries{i}") for i, arm in enumerate(arms)]
    )


def denormalize(root: DataFrame, root_key: str, arms: list[Arm], columns: list[str] | None = None, links: DataFrame | None = None) -> DataFrame:
    """Apply every arm to the root: each root row times every combination of
    one entry per arm (an arm without entries contributes one NULL entry).
    Rows per root row = product over arms of max(1, entries).

    ``links`` holds the bridge rows of all arms as :func:`stack_links` gives them, if one table has them already.
    Relations too large to broadcast are joined to their bridges, one arm after another.
    """
    fits = [is_small(arm.relation) if arm.broadcast is None else arm.broadcast for arm in arms]
    out = root
    for arm, small in zip(arms, fits):
        if not small:
            out = bridge_lookup(out, root_key, replace(arm, broadcast=False))
    folded = [arm for arm, small in zip(arms, fits) if small]
    ids = {}
    if folded:
        entries = gather_entries(stack_links(folded) if links is None else links, folded)
        out = out.join(entries, F.col(root_key) == F.col("__key"), "left")
    for i, arm in enumerate(folded):
        out = out.select("*", F.explode_outer(f"__entries{i}").alias(f"__entry{i}"))
        out = out.join(F.broadcast(arm.relation.withColumnRenamed("rel_key", f"__rel{i}")), F.col(f"__entry{i}.id") == F.col(f"__rel{i}"), "left")
        ids[arm.config_column] = F.col(f"__entry{i}.id").cast(arm.links.schema["config_key"].dataType).alias(arm.config_column)
    out = out.select(*root.columns, *[c for arm in arms for c in (ids.get(arm.config_column, arm.config_column), *arm.attributes)])
    return project_columns(out, columns) if columns else out


def project_columns(df: DataFrame, columns: list[str | tuple[str, str]]) -> DataFrame:
    """Pick columns in a fixed order; a ``(new, old)`` pair renames ``old``."""
    picked = []
    for c in columns:
        if isinstance(c, tuple):
            picked.append(F.col(c[1]).alias(c[0]))
        else:
            picked.append(F.col(c))
    return df.select(picked)
