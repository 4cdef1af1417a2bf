"""Tests that ID packing compacts standard IDs and is always lossless."""

from marketmill.functions.ids import pack_ids, unpack_ids

STANDARD_ID = "00ff" * 8
NONSTANDARD_IDS = [
    STANDARD_ID.upper(),
    f"{STANDARD_ID}\n",
    f" {STANDARD_ID}",
    STANDARD_ID[1:],
    "a" * 16,
    "\0" * 16,
    "é",
    "",
    None,
]


def test_packed_ids_remain_distinct_and_round_trip(spark):
    ids = [STANDARD_ID, "0" * 32, "61" * 16, *NONSTANDARD_IDS]
    df = spark.createDataFrame(
        [(value, value) for value in ids], "order_id string, note string"
    )
    packed = pack_ids(df)
    assert packed.filter("length(order_id) = 16").count() == 3
    assert packed.select("order_id").distinct().count() == len(ids)
    assert unpack_ids(packed.repartition(2)).filter("order_id <=> note").count() == len(
        ids
    )
