from newslake.operators import search


def test_tool_strings(spark):
    # Made-up agent tool calls for the test.
    rows = [
        (1, "monitor_travel_restrictions", [("region", "Peru")]),
        (2, "analyze_public_sentiment", [("destination", "Lima")]),
        (3, "analyze_public_sentiment", [("destination", "Lima"), ("time_frame", "week")]),
        (4, "validate_news_sources", [("new", "")]),
        (5, "validate_news_sources", [("new", "a"), ("new", "b")]),
        (6, "book_hotel", []),
        (7, "monitor_travel_restrictions", []),
    ]
    df = spark.createDataFrame(rows, "request_id long, function string, "
                                     "parameters array<struct<name:string,value:string>>")
    got = {r["request_id"]: (r["search"], r["error"]) for r in search.tool_search_strings(df).collect()}
    assert got[1] == ("travel restrictions related to monkeypox for Peru", None)
    assert got[2] == ("perception towards Lima about monkeypox in the past None", None)
    assert got[3][0].endswith("in the past week")
    assert got[4] == (None, "Missing mandatory parameter: new")
    assert got[5] == ("is it true that b", None)
    assert got[6] == (None, "Error, no function was called")
    assert got[7] == (None, "Missing mandatory parameter: region")


def test_summary_prompt(spark):
    hits = spark.createDataFrame([(1, 1, "a", "x" * 600), (1, 2, "b", None)],
                                 "question_id long, rank int, id string, content string")
    rows = search.summary_requests(hits).orderBy("rank").collect()
    head = "Please summarize the following content:\n\n"
    assert rows[0]["prompt"] == head + "x" * 500 and rows[1]["prompt"] == head
    out = search.summary_generation(search.summary_requests(hits)).collect()
    assert len(out) == 2 and all(r["error"] is None for r in out)


def test_cards_defaults(spark):
    arts = spark.createDataFrame([("m", None, None, None), ("n", "T", "", "u")],
                                 "md5_id string, title string, content string, url string")
    rows = {r["md5_id"]: r for r in search.article_cards(arts).collect()}
    assert (rows["m"]["title"], rows["m"]["content"], rows["m"]["url"]) == ("No title", "No content", "No URL")
    assert rows["n"]["content"] == ""
