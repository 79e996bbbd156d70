"""Members whose text was delivered before load without being split again (all texts are made up for the test)."""

from pyspark.sql import functions as F

from tablefeed.operators.elements import parse_members
from tablefeed.plans import reuse
from tablefeed.plans.load import FeedLoad
from tablefeed.session import new_work_dir
from tablefeed.sources.archives import MEMBER_SCHEMA

TEXTS = {"A": '[{"ID":1},{"ID":1},7]', "B": "[]", "C": None, "D": "", "E": '[{"ID":1},{"ID":1},7]'}


def members(spark, release, texts):
    rows = [(f"landing/terms/{release}", f"landing/terms/{release}/current.zip", i, f"{t}.json", None, False, text) for i, (t, text) in enumerate(texts.items())]
    return spark.createDataFrame(rows, MEMBER_SCHEMA)


def everything(load):
    return [sorted(map(repr, df.collect())) for df in (load.rows, load.winners, load.quarantine, load.rejects, load.dropped_keys)]


def test_repeated_texts_are_not_split(spark, monkeypatch):
    known = reuse.ParsedMembers(spark, new_work_dir(spark, "test-known"))
    split = []

    def counting(texts, element_text):
        split.append(texts.count())
        return parse_members(texts, element_text)

    monkeypatch.setattr(reuse, "parse_members", counting)
    first = members(spark, "20240101", TEXTS)
    assert everything(FeedLoad(spark, first, known=known)) == everything(FeedLoad(spark, first))
    assert split == [4]  # two of the five members share one text
    for texts, more in (TEXTS, []), ({**TEXTS, "B": '[{"ID":2}]'}, [1]):
        again = members(spark, "20240201", texts)
        assert everything(FeedLoad(spark, again, known=known)) == everything(FeedLoad(spark, again))
        assert split == [4, *more]
    none = first.where(F.lit(False))
    assert FeedLoad(spark, none, known=known).rows.isEmpty() and split == [4, 1]
    assert FeedLoad(spark, none, known=reuse.ParsedMembers(spark, new_work_dir(spark, "test-known"))).rows.isEmpty()
