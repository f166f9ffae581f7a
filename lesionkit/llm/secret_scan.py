"""Finding secrets in texts.

Each rule is a regular expression. From its parsed form follow strings of which
every match must contain one, and from these a Boolean query over trigrams. The
index entry of a document is the set of the queries' trigrams that it holds;
intersecting it with the rules' queries leaves the candidates, and only these
are searched with the expression. Rules without a mandatory trigram are
searched for everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as parts
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An expression that can stand for more strings than this is not spelled out.
SPELLED_OUT = 64


def _spell(tokens) -> tuple[set[str] | None, list[set[str]]]:
    """What a parsed expression stands for, in lower case.

    First all strings that it matches, or None where they are too many; then
    sets of strings, of each of which every match contains one.
    """
    whole, run, needed = True, {""}, []
    for kind, value in tokens:
        strings, inside = _spell_part(kind, value)
        needed += inside
        if strings is not None and len(run) * len(strings) <= SPELLED_OUT:
            run = {a + b for a, b in product(run, strings)}
        else:
            needed.append(run)
            whole, run = False, strings or {""}
    return (run, needed) if whole else (None, [*needed, run])


def _spell_part(kind, value) -> tuple[set[str] | None, list[set[str]]]:
    """As ``_spell``, for one part of an expression."""
    if kind is parts.LITERAL:
        return {chr(value).lower()}, []
    if kind in (parts.AT, parts.ASSERT, parts.ASSERT_NOT):
        return {""}, []
    if kind is parts.SUBPATTERN:
        return _spell(value[-1])
    if kind is parts.ATOMIC_GROUP:
        return _spell(value)
    if kind is parts.BRANCH:
        choices = [_spell(choice) for choice in value[1]]
        if all(strings is not None for strings, _ in choices):
            return set().union(*(strings for strings, _ in choices)), []
        return None, [set().union(*(_longest(strings, needed) for strings, needed in choices))]
    if kind in (parts.MAX_REPEAT, parts.MIN_REPEAT, parts.POSSESSIVE_REPEAT):
        least, most, repeated = value
        strings, needed = _spell(repeated)
        if most == 1 and strings is not None:
            return strings | ({""} if least == 0 else set()), []
        return None, [_longest(strings, needed)] if least else []
    return None, []


def _longest(strings: set[str] | None, needed: list[set[str]]) -> set[str]:
    """The set whose shortest string is longest."""
    return max([*needed, strings or {""}], key=lambda found: min(map(len, found)))


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret and its expression.

    If ``group`` is set, a match counts only when that group has at least
    ``least`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    def literals(self) -> list[str]:
        """Strings in lower case of which every match contains one, in any case."""
        return sorted(_longest(*_spell(_parser.parse(self.pattern))))

    def trigram_query(self) -> list[list[str]]:
        """Alternatives, each a list of trigrams that must all be present; empty: no requirement."""
        literals = self.literals()
        if any(len(x) < 3 for x in literals):
            return []
        return [[x[i : i + 3] for i in range(len(x) - 2)] for x in literals]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# What may stand between the lines of a key: white space, or the marks of a quoted, escaped or commented text.
_BREAK = r"""(?:[\s"'+,>#*|]|\\++[nrt])"""
# A key reaches to its END line. Without one, it ends with its base64 lines, of which the last may be short.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?:{_BREAK}*+[A-Za-z0-9+/]{{16,}}+={{0,2}}+)++"
    rf"(?:{_BREAK}++[A-Za-z0-9+/]++(?:={{1,2}}+|(?=[\x20\t]*+(?:[\r\n\"'\\]|$))))?+)?+)"
)
MORE_RULES = (
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("bearer", r"(?i:bearer) [A-Za-z0-9+/_.~-]{20,}"),
    SecretRule("service_key", r"\b(?:ghp|gho|ghs|xoxb|xoxp|sk_live|rk_live)[_-][A-Za-z0-9-]{16,}"),
    SecretRule("url_login", r"[a-z][a-z0-9+]{1,15}://[^\s:/@]{1,64}:[^\s:/@]{3,64}@"),
)
RULES = BASE_RULES + MORE_RULES

SPANS = "array<struct<start:int,number:int,kind:string,end:int>>"


def index_entry(text: Column, rules: tuple[SecretRule, ...]) -> Column:
    """Those of the rules' trigrams that a text in lower case holds."""
    grams = sorted({g for rule in rules for grams in rule.trigram_query() for g in grams})
    return F.filter(F.array(*map(F.lit, grams)), lambda g: F.contains(text, g))


def is_candidate(entry: Column, rule: SecretRule) -> Column:
    """Whether an index entry meets the rule's trigram query."""
    query = rule.trigram_query()
    if not query:
        return F.lit(True)
    every = [F.size(F.array_except(F.array(*map(F.lit, grams)), entry)) == 0 for grams in query]
    return reduce(lambda a, b: a | b, every)


def bind(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def blocks(items: Column) -> Column:
    """An array cut into about as many blocks as each is long.

    A fold that appends to an array or a text copies it at every step. Folding
    each block on its own keeps the copies short in texts with very many matches.
    """
    size = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), size)
    return F.transform(starts, lambda start: F.slice(items, start, size))


def locate(text: Column, rule: SecretRule, number: int, found: Column) -> Column:
    """The spans of the matches ``found``, in code points.

    Matches and the pieces between them alternate, so their lengths add up to
    the positions. Matches whose group is too short are passed over.
    """
    groups = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("match"), groups.alias("group"))
    lengths = lambda s: F.struct(*[F.length(s[c]).alias(c) for c in ("gap", "match", "group")])

    def advance(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["match"]
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        spans = F.when(step["group"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.cast("int").alias("at"), spans.cast(SPANS).alias("spans"))

    def advance_block(state: Column, block: Column) -> Column:
        first = F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        joined = lambda s: F.struct(s["at"].alias("at"), F.concat(state["blocks"], F.array(s["spans"])).alias("blocks"))
        return F.aggregate(block, first, advance, joined)

    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    matches = F.transform(F.slice(steps, 1, F.size(found)), lengths)
    return F.aggregate(bind(matches, blocks), first, advance_block, lambda state: F.flatten(state["blocks"]))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with column secrets: the spans found in each whole text.

    A span has start and end (in code points, end exclusive), kind, and the
    number of its rule; spans are ordered by start, then rule. Those of
    different kinds may overlap. Null and empty texts have none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    df = docs.withColumn("_lower", F.lower(whole)).withColumn("_entry", index_entry(F.col("_lower"), rules))
    none = F.array()
    df = df.withColumns(
        {
            f"_found{k}": F.when(
                is_candidate(F.col("_entry"), rule), F.regexp_extract_all(whole, F.lit(rule.pattern), F.lit(0))
            ).otherwise(none.cast("array<string>"))
            for k, rule in enumerate(rules)
        }
    )
    spans = [
        F.when(F.size(f"_found{k}") > 0, locate(whole, rule, k, F.col(f"_found{k}"))).otherwise(none.cast(SPANS))
        for k, rule in enumerate(rules)
    ]
    df = df.withColumn("secrets", F.sort_array(F.concat(*spans)))
    return df.drop("_lower", "_entry", *[f"_found{k}" for k in range(len(rules))])


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each span replaced by ``mark``; spans that overlap share one."""

    def cut_block(state: Column, block: Column) -> Column:
        """Cuts the stretch of text up to the block's last end."""
        end = F.greatest(state["at"], F.array_max(F.transform(block, lambda s: s["end"])))

        def cut(stretch: Column) -> Column:
            def cut_span(inner: Column, span: Column) -> Column:
                between = F.substring(stretch, inner["at"] - state["at"] + 1, span["start"] - inner["at"])
                fresh = span["start"] >= inner["at"]
                return F.struct(
                    F.greatest(inner["at"], span["end"]).alias("at"),
                    F.when(fresh, F.concat(inner["out"], between, F.lit(mark))).otherwise(inner["out"]).alias("out"),
                )

            first = F.struct(state["at"].alias("at"), F.lit("").alias("out"))
            joined = lambda s: F.struct(s["at"].alias("at"), F.concat(state["out"], F.array(s["out"])).alias("out"))
            return F.aggregate(block, first, cut_span, joined)

        return bind(F.substring(text, state["at"] + 1, end - state["at"]), cut)

    def rest(state: Column) -> Column:
        return F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(bind(spans, blocks), first, cut_block, rest)).otherwise(text)
