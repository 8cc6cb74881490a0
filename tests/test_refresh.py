"""The recommender refresh: who gets which offers, and what a second run on the same folder does."""
from reelkit.streaming import logs as log_streams


def test_traffic_stream_counts_no_line_twice_after_a_restart(spark, small_dir, tmp_path):
    lines = lambda: spark.readStream.schema("msg_offset bigint, value string").parquet(f"{tmp_path}/in")
    table = spark.read.parquet(f"{small_dir}/tomcat_lines.parquet").select("msg_offset", "value")
    odd = table.filter("msg_offset % 2 = 1")

    def run(part):
        part.write.mode("append").parquet(f"{tmp_path}/in")
        log_streams.write_changes(log_streams.L.hourly_traffic(lines()), f"{tmp_path}/out",
                                  f"{tmp_path}/checkpoint", availableNow=True).awaitTermination()

    run(odd)
    run(table.subtract(odd))
    totals = log_streams.traffic_totals(spark, f"{tmp_path}/checkpoint")
    want = log_streams.L.hourly_traffic(table)
    assert totals.exceptAll(want).isEmpty() and want.exceptAll(totals).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/out").select("batch").distinct().count() == 2
