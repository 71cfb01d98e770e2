"""Tests that the classifier training sample respects its row and byte limits."""

from collections import Counter

from smeltery.llm.training import SampleLimit, draw_stratified_sample


def test_stratified_sample_keeps_all_rare_label_rows_and_respects_limits(spark):
    def draw_sample(num_partitions, limit):
        df = spark.range(5000, numPartitions=num_partitions).selectExpr(
            "id",
            "lpad(string(id), 10, '0') AS text",
            "if(id < 20, 'rare', string(id % 2)) AS label",
        )
        return draw_stratified_sample(df, df.drop("text"), limit, seed=0)

    sample = draw_sample(1, SampleLimit(max_rows=220))
    counts = Counter(sample.labels)
    assert (
        counts.total() == 220
        and counts["rare"] == 20
        and abs(counts["0"] - counts["1"]) < 50
    )
    assert sample.population == {"rare": 20, "0": 2490, "1": 2490}
    assert draw_sample(7, SampleLimit(max_rows=220)).texts == sample.texts
    assert len(draw_sample(1, SampleLimit(max_rows=220, max_bytes=505)).texts) == 50
