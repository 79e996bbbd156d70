"""Tables built from the keyed records that merging all releases leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.session import new_work_dir


def records(merged: DataFrame, dataset: str, table: str, columns: list[str]) -> DataFrame:
    """One row per key of a merged table: ``key`` and the named columns, NULL where a record lacks one.

    ``merged`` has one row per key and column, as the keyed merge returns it.
    """
    own = merged.where((F.col("dataset") == dataset) & (F.col("table_name") == table))
    picked = [F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in columns]
    return own.groupBy(F.col("key_value").alias("key")).agg(*picked)


def vehicle_view(merged: DataFrame) -> DataFrame:
    """One row per delivered vehicle with its base vehicle's make, model and year.

    Vehicles whose base vehicle, make or model was never delivered stay, with NULL for
    what cannot be found. Ids are compared as text.
    """
    vehicles = records(merged, "vehicle", "VEHICLE", ["BASEVEHICLEID", "SUBMODELID", "REGIONID"]).toDF(
        "ID", "BASE_VEHICLE_ID", "SUB_MODEL_ID", "REGION_ID"
    )
    bases = records(merged, "vehicle", "BASEVEHICLE", ["MAKEID", "MODELID", "YEARID"]).toDF("base", "MAKE_ID", "MODEL_ID", "YEAR_ID")
    makes = records(merged, "vehicle", "MAKE", ["MAKENAME"]).toDF("make_key", "MAKE")
    models = records(merged, "vehicle", "MODEL", ["MODELNAME"]).toDF("model_key", "MODEL")
    found = vehicles.join(bases, F.col("BASE_VEHICLE_ID") == F.col("base"), "left")
    found = found.join(makes, F.col("MAKE_ID") == F.col("make_key"), "left").join(models, F.col("MODEL_ID") == F.col("model_key"), "left")
    return found.select("ID", "BASE_VEHICLE_ID", "SUB_MODEL_ID", "REGION_ID", "MAKE_ID", "MODEL_ID", "YEAR_ID", "MAKE", "MODEL")


def part_catalog(merged: DataFrame) -> DataFrame:
    """One row per delivered part term with its description and lists of its categories, positions and attribute names.

    Lists hold distinct values in code point order and are empty for a term without any. Ids are
    compared as text; a description that was never delivered is NULL.
    """
    terms = records(merged, "terms", "TERMINOLOGY", ["TERMINOLOGYNAME", "DESCRIPTIONID"]).toDF("term_id", "term_name", "described_by")
    texts = records(merged, "terms", "TERMDESCRIPTION", ["DESCRIPTION"]).toDF("described_by", "description")
    codes = records(merged, "terms", "CODEMASTER", ["TERMINOLOGYID", "CATEGORYID", "POSITIONID"]).groupBy(F.col("TERMINOLOGYID").alias("term_id"))
    codes = codes.agg(F.collect_set("CATEGORYID").alias("category_ids"), F.collect_set("POSITIONID").alias("position_ids"))
    names = records(merged, "attributes", "METADATA", ["METANAME"]).toDF("METAID", "name")
    used = records(merged, "attributes", "TERMATTRIBUTE", ["TERMINOLOGYID", "METAID"]).join(names, "METAID")
    attributes = used.groupBy(F.col("TERMINOLOGYID").alias("term_id")).agg(F.collect_set("name").alias("attribute_names"))
    found = terms.join(texts, "described_by", "left").join(codes, "term_id", "left").join(attributes, "term_id", "left")
    lists = [F.array_sort(F.coalesce(c, F.array().cast("array<string>"))).alias(c) for c in ("category_ids", "position_ids", "attribute_names")]
    return found.select("term_id", "term_name", "description", *lists)


def resolved_qualifiers(merged: DataFrame) -> DataFrame:
    """For every qualifier, the one that its chain of replacements ends at.

    Each round joins the table with itself and so doubles how far every row has
    followed its chain; a chain that has not ended after as many steps as there are
    qualifiers is a loop. Rounds are written, so none is computed twice.
    """
    spark = merged.sparkSession
    folder = new_work_dir(spark, "replacements")
    records(merged, "qualifier", "QUALIFIER", ["NEWQUALIFIERID", "QUALIFIERTEXT"]).write.parquet(f"{folder}/records")
    known = spark.read.parquet(f"{folder}/records")
    keys = known.select(F.col("key").alias("next"))
    chains = known.join(keys, F.col("NEWQUALIFIERID") == F.col("next"), "left").select(
        F.col("key").alias("id"), F.coalesce("next", "key").alias("at"), F.col("next").isNotNull().cast("long").alias("steps"), F.col("next").isNull().alias("ended")
    )
    for step in range(known.count().bit_length() + 1):
        chains.write.parquet(f"{folder}/{step}")
        chains = spark.read.parquet(f"{folder}/{step}")
        on = chains.select(F.col("id").alias("via"), F.col("at").alias("to"), F.col("steps").alias("more"), F.col("ended").alias("over"))
        chains = chains.join(on, F.col("at") == F.col("via")).select(
            "id", F.col("to").alias("at"), F.when(F.col("ended"), F.col("steps")).otherwise(F.col("steps") + F.col("more")).alias("steps"), F.col("over").alias("ended")
        )
    last = known.select(F.col("key").alias("last"), "NEWQUALIFIERID", "QUALIFIERTEXT")
    ends = chains.join(last, F.col("at") == F.col("last"))
    outcome = F.when(~F.col("ended"), "loop").when(F.col("NEWQUALIFIERID").isNull(), "current").otherwise("broken")
    return ends.select(
        F.col("id").alias("qualifier_id"),
        outcome.alias("outcome"),
        F.when(F.col("ended"), F.col("at")).alias("final_id"),
        F.when(F.col("ended"), F.col("QUALIFIERTEXT")).alias("final_text"),
        F.when(F.col("ended"), F.col("steps")).alias("replacements"),
    )


def table_joins(merged: DataFrame) -> DataFrame:
    """How well the values of each column of ``merged`` records fit the ids of each table, for pairs that share any.

    Distinct values meet distinct ids, so a value that fills a column, or a table of any size, adds one row per column
    and table that hold it.
    """
    spark = merged.sparkSession
    folder = new_work_dir(spark, "table-joins")
    column, table = ["dataset", "table_name", "column_name"], ["ref_dataset", "ref_table"]
    merged.where("value IS NOT NULL").select(*column, "value").distinct().write.parquet(f"{folder}/values")
    merged.select("dataset", "table_name", "key_value").distinct().toDF(*table, "value").write.parquet(f"{folder}/ids")
    values, ids = spark.read.parquet(f"{folder}/values"), spark.read.parquet(f"{folder}/ids")
    matched = values.join(ids, "value").groupBy(*column, *table).agg(F.count("*").alias("matched"))
    found = matched.join(values.groupBy(*column).agg(F.count("*").alias("column_values")), column)
    return found.join(ids.groupBy(*table).agg(F.count("*").alias("ref_ids")), table).select(*column, *table, "column_values", "matched", "ref_ids")
