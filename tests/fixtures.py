"""Small ledgers built by the tests.

The golden ledger is made up for the tests: 38 raw rows that sit on both
sides of every classifier and graph threshold.  Each tuple is (copies,
DTime, payer, receiver, amount); '' is an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = ["DTime", "inputs_input_pubkey_base58", "outputs_output_pubkey_base58",
               "outputs_output_satoshis"]

GOLDEN = [
    (1, "31/07/2018", "", "poolLo", "1250000000"),
    (1, "01/08/2018", "NaN", "poolHi", "1450000000"),
    (1, "01/08/2018", "", "under", "1249999999"),
    (1, "01/08/2018", "", "over", "1450000001"),
    (1, "01/08/2018", "", "1DiceX", "1300000000"),
    (1, "01/08/2018", "", "", "1300000000"),
    (6, "2/8/2018", "edge", "hub", "56839628"),
    (4, "2/8/2018", "hub", "edge", "10"),
    (1, "2/8/2018", "edge", "hub", "3000000000"),
    (7, "2/8/2018", "pay7", "hub", "10"),
    (1, "2/8/2018", "hub", "pay7", "10"),
    (5, "2/8/2018", "hub", "recv5", "10"),
    (1, "2/8/2018", "recv5", "hub", "10"),
    (1, "03/08/2018", "1LUCKYy", "x1dice", "100000000"),
    (1, "03/08/2018", "self", "self", "10"),
    (1, "03/08/2018", "poolLo", "poolLo", "10"),
    (1, "03/08/2018", "big", "big", "56839629"),
    (1, "03/08/2018", "payOnly", "null", "10"),
    (1, "03/08/2018", "hub", "big", "99999999"),
    (1, "04/08/2018", "bad", "bad", "abc"),
]


def golden_raw(spark: SparkSession) -> DataFrame:
    rows = [r[1:] for r in GOLDEN for _ in range(r[0])]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def raw_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
