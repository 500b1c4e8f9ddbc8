from ratelens.streaming import feed, tables

HEADER = "Snapshot ID,Snapshot Date,Checkin Date,Days,Original Price,Discount Price,Discount Code,Available Rooms,Hotel Name,Hotel Stars"


def test_exports_that_landed_together_are_loaded_in_one_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(5):  # made-up offers
        (landing / f"{i}.csv").write_text(f"{HEADER}\n{i},7/17/2015 0:00,8/12/2015 0:00,5,1178,1040,1,6,Inn {i},3\nbad line\n")
    out, bad = f"{tmp_path}/offers", f"{tmp_path}/bad"
    query = feed.start_ingest_offer_feed_stream(spark, f"{landing}/*", str(landing), out, bad, f"{tmp_path}/checkpoint")
    query.processAllAvailable()
    query.stop()
    assert sorted(r["hotel_name"] for r in feed.loaded_offers(spark, out).collect()) == [f"Inn {i}" for i in range(5)]
    assert feed.quarantined_lines(spark, bad).count() == 5
    assert tables._commits(spark, out).count() == 1
