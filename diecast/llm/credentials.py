"""Credentials in texts: found by rules, located, and redacted.

Rules are regular expressions. Running all of them over all texts is slow,
so each expression is first turned into a query of three-letter pieces
(trigrams) that a text must hold for the rule to match. An inverted index
lists the texts that hold each of these trigrams. Where the lists meet as a
rule's query asks, the rule runs on the text itself. A rule without mandatory
trigrams runs on all texts.

Rules are data to the plans, which stay the same however many there are.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from re import _constants as node
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diecast.llm.storage import written


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` matches candidates, leftmost first and without overlap; those
    whose ``group`` is shorter than ``least`` characters are no secrets.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0


#: A private key in PEM form, with all that stands up to its END line. Where that
#: is missing, the key is what follows of header lines and long base64 lines,
#: and one shorter line, its last. Lines may be indented, quoted or joined by
#: written-out line ends, as in JSON. Possessive loops keep long keys off the stack.
_BREAK = r"""(?:[\s"'>#*|]|\\[nr])"""
PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    "(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}*+(?:[A-Z][A-Za-z]*+-[A-Za-z]++:\x20*+[^\s\\]*+|[A-Za-z0-9+/=]{{16,}}+))*+"
    rf"""(?:[\x20\t"']*+(?:[\r\n]|\\[nr]){_BREAK}*+[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:["'\r\n]|\\[nr]|\Z)))?+)"""
)

#: Every rule, in the order in which spans that start together are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         12, 2),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]+", 16),
    Rule("private_key", PRIVATE_KEY, 0),
)
#: How many of them make up the base set that digests are taken over.
BASE = 3


#: Strings that part of an expression may stand for and still be spelled out.
SPELLINGS = 32


def _spellings(parsed: Iterable) -> set[str] | None:
    """All strings, in lower case, that a parsed expression matches; None if
    they are too many."""
    found = {""}
    for kind, value in parsed:
        more: set[str] | None = None
        if kind is node.LITERAL and value < 128:
            more = {chr(value).lower()}
        elif kind is node.SUBPATTERN:
            more = _spellings(value[-1])
        elif kind is node.IN:
            more = _any_of([item] for item in value)
        elif kind is node.BRANCH:
            more = _any_of(value[1])
        elif kind is node.MAX_REPEAT and value[:2] == (0, 1):
            more = _any_of([[], value[2]])
        if more is None or len(found) * len(more) > SPELLINGS:
            return None
        found = {one + other for one in found for other in more}
    return found


def _any_of(choices: Iterable) -> set[str] | None:
    found = [_spellings(choice) for choice in choices]
    return None if None in found else set().union(*found)


@lru_cache
def trigram_query(pattern: str) -> tuple[frozenset[frozenset[str]], ...]:
    """The trigrams that every match of ``pattern`` holds, in lower case.

    Of each of the sets returned, at least one member must occur in whole.
    The expression is read in stretches that can be spelled out; what lies
    between them, such as a run of any length, asks for nothing.
    """
    query, stretch = [], []
    for part in [*_parser.parse(pattern), None]:
        if part and _spellings([*stretch, part]) is not None:
            stretch.append(part)
            continue
        needs = {frozenset(w[i:i + 3] for i in range(len(w) - 2)) for w in _spellings(stretch)}
        if all(needs):
            # What asks for more than another choice does adds nothing.
            query.append(frozenset(n for n in needs if not any(other < n for other in needs)))
        stretch = [part] if part and _spellings([part]) is not None else []
    return tuple(query)


def _trigrams(rules: Sequence[Rule]) -> list[str]:
    return sorted({t for rule in rules for choices in trigram_query(rule.pattern) for need in choices for t in need})


def _rows(values: Iterable, schema: str) -> Column:
    """Plain values as an array of structs."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<struct<{schema}>>")


def postings(texts: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The inverted index of the column ``text``: each ``trigram`` of the rules
    with the ``id`` of every text that holds it, in either case.

    An id is the hash of a text, so copies share theirs. Texts whose hashes
    clash count as one that holds the trigrams of both, which loses no match.
    """
    trigrams = F.array(*map(F.lit, _trigrams(rules))).cast("array<string>")
    # As an array's only element, the text is put in lower case once.
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(trigrams, lambda t: F.contains(text, t)))[0]
    return texts.select(F.explode(held).alias("trigram"), F.xxhash64("text").alias("id")).distinct()


def candidates(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The texts that rules may match, by their trigrams: ``id`` and ``places``
    of such rules in ``rules``. Rules without mandatory trigrams are left out."""
    needs = [{"trigram": trigram, "place": place, "clause": clause, "choice": choice, "size": len(need), "clauses": len(query)}
             for place, query in enumerate(trigram_query(rule.pattern) for rule in rules)
             for clause, choices in enumerate(query)
             for choice, need in enumerate(sorted(choices, key=sorted)) for trigram in sorted(need)]
    needs = index.sparkSession.range(1).select(F.inline(_rows(
        needs, "trigram:string,place:int,clause:int,choice:int,size:int,clauses:int")))
    # Dealt out by text once, the lists are intersected without another shuffle.
    # The rules' needs are as many as the rules make them, whatever the texts.
    whole = (index.repartition("id").join(F.broadcast(needs), "trigram")
             .groupBy("id", "place", "clauses", "clause", "choice", "size").count().filter("count = size"))
    return (whole.groupBy("id", "place", "clauses").agg(F.collect_set("clause").alias("met"))
            .filter(F.size("met") == F.col("clauses"))
            .groupBy("id").agg(F.collect_list("place").alias("places")))


def with_candidates(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``rows``, which have a column ``text``, with ``places``: the rules to run on it, in order."""
    # Written down, the candidates have a known size. Spark sends them to the
    # texts if they are few, and else brings both together.
    found = written(candidates(postings(rows, rules), rules), "candidates").withColumnRenamed("id", "of")
    always = F.array(*[F.lit(i) for i, rule in enumerate(rules) if not trigram_query(rule.pattern)]).cast("array<int>")
    places = F.array_sort(F.concat(always, F.coalesce("places", F.array().cast("array<int>"))))
    return rows.join(found, F.xxhash64("text") == F.col("of"), "left").drop("of").withColumn("places", places)


def _searchable(rule: Rule) -> Rule:
    """The rule without matches that are too short, where that changes
    nothing else: at the end of a pattern that is one run of characters."""
    if rule.group == 0 and rule.pattern.endswith("+"):
        head = rule.pattern.rpartition("[")[0]
        return replace(rule, pattern=f"{rule.pattern[:-1]}{{{rule.least - len(head)},}}", least=0)
    return rule


def _looked_up(rules: Sequence[Rule]) -> Callable[[Column], Column]:
    """From a place in ``rules`` to what to search for: ``pattern``, ``group`` and ``least``."""
    table = _rows(({"pattern": r.pattern, "group": r.group, "least": r.least} for r in map(_searchable, rules)),
                  "pattern:string,group:int,least:int")
    return lambda place: F.get(table, place)


def _matches(rule: Column, text: Column) -> tuple[Column, Column, Column]:
    """Texts between matches, matches, and whether each is long enough."""
    return (F.split(text, rule["pattern"], -1), F.regexp_extract_all(text, rule["pattern"], F.lit(0)),
            F.transform(F.regexp_extract_all(text, rule["pattern"], rule["group"]),
                        lambda value: F.length(value) >= rule["least"]))


#: Matches whose spans are added up at a time.
RUN = 200


def rule_spans(rule: Column, text: Column) -> Column:
    """Spans of a rule's secrets in ``text``: (``start``, ``end``) in code
    points from 0, end exclusive."""
    between, found, kept = _matches(rule, text)
    spans = "array<struct<start:int,end:int>>"

    def add(at: Column, match: Column) -> Column:
        start = at["at"] + F.length(match["between"])
        end = start + F.length(match["found"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(match["kept"], F.concat(at["spans"], span))
                        .otherwise(at["spans"]).alias("spans"))

    def add_run(at: Column, run: Column) -> Column:
        nothing = F.struct(at["at"].alias("at"), F.array().cast(spans).alias("spans"))
        done = F.aggregate(run, nothing, add)
        return F.struct(done["at"].alias("at"), F.concat(at["runs"], F.array(done["spans"])).alias("runs"))

    matches = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"),
                           found.alias("found"), kept.alias("kept"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans}>").alias("runs"))

    def in_runs(matches: Column) -> Column:
        """A span is added by copying those before it, so matches are taken in runs."""
        runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(RUN)),
                           lambda first: F.slice(matches, first, F.lit(RUN)))
        return F.flatten(F.aggregate(runs, start, add_run)["runs"])

    # As an array's only element, the matches are looked for once, not per run.
    return F.transform(F.array(matches), in_runs)[0]


def redact(texts: DataFrame, text: str, mark: str = "[SECRET]",
           rules: Sequence[Rule] = RULES) -> DataFrame:
    """``texts`` with every secret in the column ``text`` replaced by ``mark``.

    Rules work one after the other on what the one before left; all other
    columns, and null texts, stay as they are.
    """
    rule_at = _looked_up(rules)

    def clean(value: Column, place: Column) -> Column:
        rule = rule_at(place)
        between, found, kept = _matches(rule, value)
        shown = F.zip_with(found, kept, lambda match, secret: F.when(secret, F.lit(mark)).otherwise(match))
        joined = F.array_join(F.zip_with(
            between, shown, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
        return F.when(F.rlike(value, rule["pattern"]), joined).otherwise(value)

    rows = with_candidates(texts.select(F.struct("*").alias("row"), F.col(text).alias("text")), rules)
    cleaned = F.aggregate("places", F.col("text"), clean)
    return rows.select(*[(cleaned if name == text else F.col("row")[name]).alias(name) for name in texts.columns])


def find_secrets(texts: DataFrame, key: str, text: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """All spans of all rules, per text.

    Returns a row per input row, repeated ones included: the key under its own
    name and ``found``, an array of (``start``, ``rule``, ``end``) by start,
    then by the rules' order (``rule`` is its place in ``rules``). Texts
    without secrets have an empty array, and so have null and empty texts.
    """
    rule_at = _looked_up(rules)

    def search(place: Column) -> Column:
        rule = rule_at(place)
        spans = F.transform(rule_spans(rule, F.col("text")), lambda span: F.struct(
            span["start"].alias("start"), place.alias("rule"), span["end"].alias("end")))
        return F.when(F.rlike("text", rule["pattern"]), spans).otherwise(
            F.array().cast("array<struct<start:int,rule:int,end:int>>"))

    rows = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return with_candidates(rows, rules).select(
        F.col("key").alias(key), F.array_sort(F.flatten(F.transform("places", search))).alias("found"))


def listed(found: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(found, lambda span: F.concat_ws(
        ":", F.element_at(kinds, span["rule"] + 1), span["start"], span["end"])), ",")
