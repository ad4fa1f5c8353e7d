"""Transcript repair against a search through all edits. All chat turns are made up for these tests."""

import hashlib
import heapq
import random
import re

from convorec.llm.transcripts import Repair, repair_transcripts, transcript_report

ORDER = re.compile(r"(s?(ua)+)?$")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, id string, cost string"


def _cheapest(messages):
    """Lowest cost and least audit by trying edits in order of cost; messages are (initial, must go, truncated)."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(messages) and ORDER.match(roles):
            return cost, audit
        if (audit, roles) in seen or not re.match(r"s?(ua)*u?$", roles):
            continue
        seen.add((audit, roles))
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role))
        if at < len(messages):
            initial, must_go, truncated = messages[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if not must_go:
                more = cost + 3 * truncated
                heapq.heappush(queue, (more, audit + "K", at + 1, roles + (initial or "-")))
                for role in "ua":
                    heapq.heappush(queue, (more + 3, audit + "R", at + 1, roles + role))


def test_repairs_are_the_cheapest_with_the_least_audit():
    rng = random.Random(1)
    for case in range(1500):
        messages = [(rng.choice(["s", "u", "u", "a", "a", "" if case % 5 == 0 else "u"]), rng.random() < 0.2, rng.random() < 0.3)
                    for _ in range(rng.randint(0, 6))]
        repair = Repair()
        edits = [e.kind for m in messages for e in repair.add(("turn",), *m)] + [e.kind for e in repair.finish()]
        assert (repair.cost, "".join(edits)) == _cheapest(messages), messages


def test_edits_are_settled_long_before_the_end():
    repair, open_edits = Repair(), 0
    for i in range(5000):
        list(repair.add((i,), "ua"[i % 2] if i % 7 else "a", i % 11 == 0, i % 5 == 0))
        open_edits = max(open_edits, *(len(repair._unsettled(edit)) for _, edit in repair.best.values()))
    assert open_edits < 30


def test_faults_and_repaired_lines(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello"), (1, None, "assistant", None),
        (2, 5, "assistant", "Only this."),
        (3, 0, "user", ""), (3, 1, None, "x."),
        (None, 0, "user", "No id?"), (None, 1, "assistant", "None."),
    ]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    report = {r["conv_id"]: tuple(r)[1:-1] for r in transcript_report(table).collect()}
    #                gaps, blank, duplicate, truncated, illegal, cost, audit
    assert report == {1: (2, 1, 1, 1, 2, 11, "DKKDK"), 2: (0, 0, 0, 0, 0, 3, "IK"), 3: (0, 1, 0, 0, 1, 8, "DD"),
                      None: (0, 0, 0, 0, 0, 0, "KK")}
    edits = repair_transcripts(table).where("conv_id = 1").orderBy("step").collect()
    assert [(e["edit"], e["fault"]) for e in edits] == [
        ("delete", "blank"), ("keep", None), ("keep", None), ("delete", "duplicate"), ("keep", "truncated")]
    lines = "\n".join(f"{e['role']}:{e['text']}" for e in edits if e["edit"] != "delete")
    assert lines == "system:Be kind.\nuser:Hi!\nassistant:Hello"
    sums = {r["conv_id"]: r["repaired_sha256"] for r in transcript_report(table).collect()}
    assert sums[1] == hashlib.sha256(lines.encode()).hexdigest()
    assert sums[2] == hashlib.sha256(b"user:\nassistant:Only this.").hexdigest()
    assert sums[3] == hashlib.sha256(b"").hexdigest()
    assert transcript_report(table.where("turn = 99")).count() == 0
