"""Appending to a saved bit-sliced index against building it anew."""

import pytest

from tracksift.operators import bitslice

FAR = 1 << 60


@pytest.mark.parametrize("build", [bitslice.bitslice_build, bitslice.bitslice_words])
def test_append_of_far_lower_values_equals_a_new_index(spark, scratch, build):
    cells = [(i, None if i % 7 == 0 else str((i * 7919) % 1000 - (FAR + i if i % 3 == 1 else 0))) for i in range(300)]
    rows = spark.createDataFrame(cells, "row_id bigint, amount string")
    first, batch = rows.filter("row_id % 3 <> 1"), rows.filter("row_id % 3 = 1")
    bitslice.save_index(build(first, "row_id", "amount"), f"{scratch}/index")
    expected = sorted(map(tuple, bitslice.bitslice_build(rows, "row_id", "amount").collect()))
    for _ in range(2):
        merged = bitslice.bitslice_append(spark, f"{scratch}/index", batch, "row_id", "amount")
        assert sorted(map(tuple, merged.select("slice", "word_id", "bits", "offset", "n_bits").collect())) == expected
