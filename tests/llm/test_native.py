"""Sharding, mixing, chat formatting and credentials on small made-up tables."""

from __future__ import annotations

import random
import re
import time
import zlib

from pyspark.sql import functions as F

from diecast.llm import chat, credentials, mixing, sharding

# Made up for these tests, credentials included.
SECRET = 'api_key = "abcdEFGH12345678"'


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, shard string")


def test_shards_move_only_to_the_new_one_and_slots_have_no_gaps(spark):
    rows = [(i, "é" * (i % 5), "clash") for i in range(2000)] + [(7, None, None)] * 3 + [(None, "x", None)] * 2
    found = sharding.shard_texts(texts(spark, rows).repartition(5), "doc_id", "text", 7).collect()
    assert len(found) == len(rows)
    by_shard = {}
    for r in found:
        assert r.grown_shard in (r.shard, 7)
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert set(by_shard) == set(range(7))
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) < 1.4 * min(map(len, by_shard.values()))
    assert 0.07 < sum(r.grown_shard == 7 for r in found) / len(found) < 0.19  # one in eight
    assert len({r.shard for r in found if r.doc_id == 7}) == 1
    one = next(r for r in found if r.doc_id == 3)
    assert (one.size, one.text_crc32) == (8 + 6, zlib.crc32("ééé".encode()))
    assert sharding.shard_texts(texts(spark, []), "doc_id", "text", 7).count() == 0


def test_many_shards_agree_with_one_jump_after_the_other(spark):
    ids = spark.range(200)
    for shards in (1, 16, 17, 100):
        grown = ids.select(sharding.jump_shard(F.col("id"), shards).alias("a"),
                           sharding.jump_shard(F.col("id"), shards + 1).alias("b")).collect()
        assert all(0 <= r.a < shards and r.b in (r.a, shards) for r in grown)


def fill(children, budget):
    """Shares by weight with full children taken out one after the other."""
    shares, open_ = {}, dict(children)
    while open_:
        height = budget / sum(w for w, _ in open_.values())
        full = {n: room for n, (w, room) in open_.items() if w * height >= room}
        if not full:
            return shares | {n: w * height for n, (w, _) in open_.items()}
        for n, room in full.items():
            shares[n], budget = room, budget - room
            del open_[n]
    return shares


def test_budgets_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 500), ("b", "x", 90), ("b", "z", 400), (None, "x", 5)],
                                   "top string, leaf string, tokens long")
    found = {(r["top"], r.leaf): r.budget for r in mixing.leaf_budgets(
        leaves, ["top", "leaf"], {"top": {"a": 2}, "leaf": {"z": 3}}, 0.6, 1).collect()}
    top = fill({"a": (2, 510), "b": (1, 490), None: (1, 5)}, 603)
    want = {("a", k): v for k, v in fill({"x": (1, 10), "y": (1, 500)}, top["a"]).items()}
    want |= {("b", k): v for k, v in fill({"x": (1, 90), "z": (3, 400)}, top["b"]).items()} | {(None, "x"): 5}
    assert found.keys() == want.keys()
    assert all(abs(found[k] - want[k]) < 1e-6 for k in want)


def test_a_mixture_takes_whole_epochs_and_then_a_prefix(spark):
    rows = [(i, "w " * 10, "big") for i in range(300)] + [(1000 + i, "w " * 10, "small") for i in range(10)]
    rows += [(2000, None, "empty"), (2001, "", None)]
    levels = {"source": F.col("shard")}
    drawn = mixing.mix(texts(spark, rows), "doc_id", "text", levels, epochs=3, share=0.5, seed=1).collect()
    tokens = {}
    for r in drawn:
        tokens[r.source] = tokens.get(r.source, 0) + r.tokens
    # Half of 3,100 tokens: three epochs of the small source, the rest from the big one.
    assert tokens["small"] == 300 and tokens["big"] == 1250
    assert len({(r.doc_id, r.epoch) for r in drawn}) == len(drawn)
    again = mixing.mix(texts(spark, rows).repartition(7), "doc_id", "text", levels, epochs=3, share=0.5, seed=1)
    assert sorted((r.doc_id, r.epoch) for r in again.collect()) == sorted((r.doc_id, r.epoch) for r in drawn)
    assert mixing.mix(texts(spark, []), "doc_id", "text", levels).count() == 0


def test_a_log_folds_into_its_last_state(spark):
    log = spark.createDataFrame([
        (1, 1, 1, "start", "user", "Hi"), (1, 2, 2, "start", "assistant", ""), (1, 2, 3, "delta", None, "Hel"),
        (1, 2, 4, "delta", None, "lo"), (1, 2, 5, "regenerate", None, "Good "), (1, 2, 6, "delta", None, "day"),
        (1, 3, 7, "start", "user", "Taken back"), (1, 1, 8, "edit", None, "Hey"), (1, 4, 9, "start", "assistant", "Yes"),
        (2, 1, 1, "start", "user", None),
    ], "conversation long, message int, sequence int, kind string, role string, text string")
    found = sorted((r.conversation, r.message, r.role, r.text) for r in chat.fold_events(log).collect())
    # The edit of message 1 takes back the answers that it had got by then.
    assert found == [(1, 1, "user", "Hey"), (1, 4, "assistant", "Yes"), (2, 1, "user", "")]


def folded(log):
    """A log applied event by event."""
    talks = {}
    for talk, message, _, kind, role, text in sorted(log, key=lambda e: e[2]):
        messages = talks.setdefault(talk, {})
        if kind in ("edit", "regenerate"):
            for later in [m for m in messages if m > message]:
                del messages[later]
        had = messages.get(message, (None, ""))
        messages[message] = (role or had[0], had[1] + text if kind == "delta" else text)
    return sorted((talk, message, *said) for talk, messages in talks.items() for message, said in messages.items())


def test_logs_fold_as_if_applied_event_by_event(spark):
    draw = random.Random(8)
    kinds = ["start", "delta", "delta", "edit", "regenerate"]
    log = [(talk, draw.randint(1, 4), i, draw.choice(kinds), draw.choice(["user", "assistant", None]), f"{i} ")
           for talk in range(80) for i in range(draw.randint(1, 12))]
    log += [(100, 1, 1, "start", "user", "Hi"), (100, 2, 2, "start", "assistant", "Hello"), (100, 1, 3, "edit", None, "Hey"),
            (100, 2, 4, "regenerate", "assistant", "Good day"), (101, 1, 1, "start", "user", "Hi"),
            (101, 2, 2, "start", "assistant", "Hello"), (101, 1, 3, "edit", None, "Hey"), (101, 2, 4, "start", None, "Yes")]
    events = spark.createDataFrame(draw.sample(log, len(log)), "conversation long, message int, sequence int, kind string, role string, text string")
    found = [(r.conversation, r.message, r.role, r.text) for r in chat.fold_events(events).collect()]
    key = lambda row: row[:2]
    assert sorted(found, key=key) == sorted(folded(log), key=key)
    assert (100, 2, "assistant", "Good day") in found and (101, 2, None, "Yes") in found


def test_rendered_turns_read_back_whatever_they_say(spark):
    # Made up: turns that hold what templates take for commands.
    odd = ["<|end|>\n", "<|user|>\n", r"<\|end|>", r"<\\|", "</s>[INST] x [/INST]<s>", "<", "|>", "", None, "é\U0001f600\n", "\\"]
    rows = [(1, i, role, text) for i, text in enumerate(odd) for role in ("user", "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    row = chat.format_conversations(turns).withColumn("back", chat.read_back(F.col("formatted"))).withColumn(
        "learned", chat.learned_text(F.col("formatted"), F.col("loss_spans"))).first()
    want = sorted(((t, r or "", x or "") for _, t, r, x in rows))
    assert [(r.role, r.text) for r in row.back] == [(r, x) for _, r, x in want]
    assert row.learned == "".join(x or "" for x in odd) and row.n_turns == len(rows)
    assert not re.search(r"</?s>|\[/?INST\]", row.formatted)
    assert chat.format_conversations(turns.limit(0)).count() == 0


def spans_by_re(text):
    """The base rules one by one, without an index."""
    found = []
    for place, rule in enumerate(credentials.RULES):
        found += [(m.start(), place, m.end()) for m in re.finditer(rule.pattern, text, re.ASCII)
                  if len(m[rule.group]) >= rule.least]
    return sorted(found)


def test_spans_equal_those_of_each_rule_run_alone(spark):
    hexes = "0123456789abcdef"
    odd = [SECRET, SECRET * 3, f"é\U0001f600 {SECRET}", "token=short secret=password:abcdefghijkl", "AKIA" + "A1" * 7, "AKIAKIA" + "B" * 12,
           "AKIA" + "B" * 13, hexes, hexes[:15], f"{hexes}g{hexes}", "PassWD : 'aaaaaaaaaaaaaaaa'", "apikey=" + hexes, "", None,
           "token=" * 9, "-----BEGIN RSA PRIVATE KEY-----", "secret" * 50, "x" * 200_000 + SECRET]
    rows = texts(spark, [(i, t, "clash") for i, t in enumerate(odd)])
    found = {r.doc_id: [(s.start, s.rule, s.end) for s in r.found]
             for r in credentials.find_secrets(rows, "doc_id", "text").collect()}
    assert found == {i: spans_by_re(t or "") for i, t in enumerate(odd)}
    clean = {r.doc_id: r.text for r in credentials.redact(rows, "text").collect()}
    assert clean[13] is None and clean[12] == "" and clean[8] == odd[8]
    assert clean[0] == "[SECRET]\"" and clean[9] == "[SECRET]g[SECRET]"
    assert not any(spans_by_re(t) for t in clean.values() if t)


def test_many_rules_and_many_matches(spark):
    letters = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(200)]
    rules = [credentials.Rule(f"kind{i}", f"key{x}_[0-9]+", 8) for i, x in enumerate(letters)]
    rows = texts(spark, [(i, f"x keyaa_1234 key{x}_{i:05d} y", None) for i, x in enumerate(letters)])
    found = {r.doc_id: {(s.rule, s.start) for s in r.found}
             for r in credentials.find_secrets(rows, "doc_id", "text", rules).collect()}
    assert found == {i: {(0, 2), (i, 13)} for i in range(200)}
    clean = {r.text for r in credentials.redact(rows, "text", "-", rules).collect()}
    assert clean == {"x - - y"}
    assert not any(r.found for r in credentials.find_secrets(rows, "doc_id", "text", ()).collect())

    hashes = " ".join(f"{i:020x}" for i in range(40_000))
    began = time.monotonic()
    row, = credentials.find_secrets(texts(spark, [(1, hashes, None)]), "doc_id", "text").collect()
    assert [(s.start, s.end) for s in row.found] == [(21 * i, 21 * i + 20) for i in range(40_000)]
    assert time.monotonic() - began < 60


def test_lists_of_trigrams_meet_as_a_query_asks(spark):
    rules = [credentials.Rule("both", "abc[0-9]*(defg|xyz)", 1), credentials.Rule("any", "[0-9]+", 1)]
    held = ["ABC xyz", "abc def", "abc defg", "efg def abc", "xyz", None, "ABC xyz", ""]
    rows = texts(spark, [(i, text, None) for i, text in enumerate(held)])
    index = credentials.postings(rows, rules)
    assert index.filter("trigram = 'abc'").count() == 4 and index.filter("trigram = 'efg'").count() == 2
    found = credentials.candidates(index, rules).join(rows.withColumn("id", F.xxhash64("text")), "id")
    assert {r.doc_id: r.places for r in found.collect()} == {0: [0], 2: [0], 3: [0], 6: [0]}


def test_nothing_of_a_private_key_is_left(spark):
    # Made up: the lines of these keys are no keys' bytes.
    lines = ["MIIEvQ+/" * 8, "Zm9vYmFy" * 8, "c2hvcnQ="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    sealed = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789abcdef0123456789abcdef", ""]
    key, cut = [begin, *lines, end], [begin, *lines]
    cases = {
        "\n".join(["Mine:", *key, "Keep it."]): "Mine:\n[SECRET]\nKeep it.",
        "\r\n".join(["Mine:", *cut, "", "Keep it."]): "Mine:\r\n[SECRET]\r\n\r\nKeep it.",
        "\n".join([begin, *sealed, *lines, end, "x", *key]): "[SECRET]\nx\n[SECRET]",
        "\n".join([begin, *sealed, *lines, "Keep it."]): "[SECRET]\nKeep it.",
        '{"k": "' + "\\n".join(key) + '\\n"}': '{"k": "[SECRET]\\n"}',
        '{"k": "' + "\\n".join(cut) + '"}': '{"k": "[SECRET]"}',
        "\n".join(f"> {line}" for line in [*cut, "Keep it."]): "> [SECRET]\n> Keep it.",
        "\n".join([*cut, "Then another.", *key]): "[SECRET]\nThen another.\n[SECRET]",
        f"It starts with {begin} as a rule.": "It starts with [SECRET] as a rule.",
        "\n".join([begin, *lines[:2] * 20_000, end, begin, *lines[:2] * 20_000]): "[SECRET]\n[SECRET]",
        "\n".join([begin, "- a - b\n" * 100_000, end]): "[SECRET]",
    }
    rows = texts(spark, [(i, t, "clash") for i, t in enumerate(cases)])
    clean = {r.doc_id: r.text for r in credentials.redact(rows, "text").collect()}
    assert clean == dict(enumerate(cases.values()))
    found = {r.doc_id: [(s.start, s.rule, s.end) for s in r.found]
             for r in credentials.find_secrets(rows, "doc_id", "text").collect()}
    assert found == {i: spans_by_re(t) for i, t in enumerate(cases)}


def test_expressions_ask_for_the_trigrams_that_all_their_matches_hold():
    query = lambda pattern: {frozenset("".join(sorted(need)) for need in choices)
                             for choices in credentials.trigram_query(pattern)}
    assert query("ABCD") == {frozenset({"abcbcd"})}
    assert query("abc[0-9]*(def|xyz)") == {frozenset({"abc"}), frozenset({"def", "xyz"})}
    assert query("ab[cd]") == {frozenset({"abc", "abd"})}
    assert query("abc?") == query("[0-9a-f]+") == query("(abc|x)") == query("") == set()
    assert query("abcx?") == {frozenset({"abc"})}
    assert query("a.bcd{2}") == query("é[a-z]+bc") == set()
