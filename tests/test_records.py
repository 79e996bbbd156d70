"""Keyed records: resumed merges, the vehicle view and replacement chains (all records are made up for the test)."""

import os

from tablefeed import jobs
from tablefeed.plans import records
from tablefeed.session import new_work_dir


def merged(spark, tables):
    rows = [(d, t, key, c, v) for (d, t), keyed in tables.items() for key, record in keyed.items() for c, v in record.items()]
    return spark.createDataFrame(rows, "dataset string, table_name string, key_value string, column_name string, value string")


def test_chains_of_replacements(spark):
    following = {"1": "2", "2": "3", "3": None, "4": "9", "5": "4", "6": "6", "7": "8", "8": "7", "10": "7", **{f"c{i}": f"c{i + 1}" for i in range(40)}, "c40": None}
    table = {k: {"QUALIFIERID": k, "NEWQUALIFIERID": v, "QUALIFIERTEXT": f"text {k}"} for k, v in following.items()}
    found = {r.qualifier_id: tuple(r)[1:] for r in records.resolved_qualifiers(merged(spark, {("qualifier", "QUALIFIER"): table})).collect()}
    for start in following:
        at, seen = start, []
        while at not in seen and following.get(at) in following:
            seen.append(at)
            at = following[at]
        if at in seen:
            assert found[start] == ("loop", None, None, None)
        else:
            assert found[start] == ("broken" if following[at] else "current", at, f"text {at}", len(seen))
    assert len(found) == len(following)


def test_vehicles_stay_when_parts_are_missing(spark):
    found = records.vehicle_view(merged(spark, {
        ("vehicle", "VEHICLE"): {"1": {"BASEVEHICLEID": "7", "REGIONID": "2"}, "2": {"BASEVEHICLEID": "07"}, "3": {"VEHICLEID": "3"}},
        ("vehicle", "BASEVEHICLE"): {"7": {"MAKEID": "5", "MODELID": "6", "YEARID": "1999"}},
        ("vehicle", "MAKE"): {"5": {"MAKENAME": " Ä "}},
    }))
    assert {tuple(r) for r in found.collect()} == {
        ("1", "7", None, "2", "5", "6", "1999", " Ä ", None), ("2", "07", *[None] * 7), ("3", *[None] * 8),
    }


def test_merge_resumes_beside_what_a_stopped_run_left(spark, data_root):
    folder, state = f"{data_root}/sf0.001", new_work_dir(spark, "test-merge")
    os.makedirs(f"{state}/g0-half-written")
    first = jobs.merge_release_by_key(spark, folder, state).exceptAll(jobs.merge_release_by_key(spark, folder))
    assert first.isEmpty()
    again = jobs.merge_release_by_key(spark, folder, state)
    assert again.count() == jobs.merge_release_by_key(spark, folder).count()
