"""Users and campaigns that share intents."""

from convorec.operators import graph


def test_intent_pairs_are_counted_where_they_are_made(spark, monkeypatch):
    monkeypatch.setattr(graph, "BLOCK_EDGES", 40)
    expressed = {(f"u{i}", f"t{j}") for i in range(30) for j in range(8) if (i * j) % 3 != 1}
    targets = {(f"c{i}", f"t{j}") for i in range(25) for j in range(10) if (i + j) % 4 == 0}
    found = graph.intent_two_hop(spark.createDataFrame(sorted(expressed), "user_id string, intent string"),
                                 spark.createDataFrame(sorted(targets), "campaign_id string, intent string"))
    want = {}
    for user, intent in expressed:
        for campaign, wanted in targets:
            if intent == wanted:
                want[user, campaign] = want.get((user, campaign), 0) + 1
    assert {(r["user_id"], r["campaign_id"]): r["shared_intents"] for r in found.collect()} == want
    assert found.count() == len(want)
    # Only edges are dealt over tasks; there are far more pairs.
    assert "hashpartitioning(user_id" in found._jdf.queryExecution().toString()
    shuffled = [line for line in found._jdf.queryExecution().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("campaign_id" in line for line in shuffled)
