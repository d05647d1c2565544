"""Extract candidate credentials and their classifier features using only Spark SQL expressions."""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpanel.llm.documents import let

CONTEXT_CHARS = 40

# Context keywords that indicate a credential or a harmless identifier, respectively.
SECRET_WORDS = "passw|pwd|passphrase|secret|token|key|auth|bearer|credential"
NON_SECRET_WORDS = (
    r"commit|sha|md5|hash|checksum|digest|uuid|(?<![a-z])id|etag|version|example"
)

# A candidate is a private key block, any value assigned to a name containing a secret keyword, a
# long value assigned to any other name, or a long run of token characters.
_KEY_BODY_PATTERN = r"[^-]*+-----END [A-Z ]{1,40}-----|(?:\s*+[\w+/=]{16,}+)*+"
_PRIVATE_KEY_PATTERN = (
    rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----(?:{_KEY_BODY_PATTERN})"
)
_OPERATOR_PATTERN = r"""["'\]]{0,2}+[ \t]*+(?>=>|:=|={1,3}|:)[ \t]*+"""
_ASSIGNMENT_PATTERN = rf"""{_OPERATOR_PATTERN}["'`]?+"""
# The lookbehind for the name is slow, so only evaluate it where an operator follows.
_AFTER_SECRET_NAME_PATTERN = (
    rf"(?<=\w)(?={_OPERATOR_PATTERN})(?<=(?i:{SECRET_WORDS})[\w-]{{0,{CONTEXT_CHARS}}})"
)
_NOT_EMPTY_PATTERN = r"""(?!(?:""|'')(?!["']))"""
_QUOTED_VALUE_PATTERN = "|".join(
    rf"(?<={q})(?:[^{q}\\\n]++|\\.)++(?={q})" for q in "\"'`"
)
# Match up to the next whitespace, excluding trailing quotes, commas and semicolons.
_UNQUOTED_VALUE_PATTERN = r"""(?:[^\s"'`,;]++|["'`,;][)\]}"'`,;]*+(?=\S))++"""
_NAMED_SECRET_PATTERN = (
    f"{_AFTER_SECRET_NAME_PATTERN}(?={_OPERATOR_PATTERN}{_NOT_EMPTY_PATTERN}){_ASSIGNMENT_PATTERN}"
    f"(?:{_PRIVATE_KEY_PATTERN}|{_QUOTED_VALUE_PATTERN}|{_UNQUOTED_VALUE_PATTERN})"
)
# A trailing = counts as Base64 padding unless it assigns the next value.
_PADDING_PATTERN = rf"""(?:(?!{_AFTER_SECRET_NAME_PATTERN})={{1,2}}(?!["']?\w))?"""
_LONG_VALUE_PATTERN = (
    r"""[=:][ \t]{0,3}["']?[^\s"'`,;:=/\\][^\s"'`,;:=\\]{7,}+(?!=["']?\w)"""
)
_TOKEN_PATTERN = r"[\w+/-]{16,}+(?:\.[\w-]{16,}+){0,2}+"
CANDIDATE_PATTERN = f"{_PRIVATE_KEY_PATTERN}|{_NAMED_SECRET_PATTERN}|(?:{_LONG_VALUE_PATTERN}|{_TOKEN_PATTERN}){_PADDING_PATTERN}"

# Path patterns that suggest dummy values or live configuration, respectively.
SAMPLE_PATH_PATTERN = "test|example|sample|fixture|mock|docs?/|readme"
CONFIG_PATH_PATTERN = r"\.env|conf|settings|secret|credential|deploy|prod"

# Publicly documented prefixes of well-known credential formats.
VENDOR_PREFIXES = (
    "AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ|-----BEGIN"
)

# Names whose secret values may be plain words, and literals that do not represent a real value.
PASSWORD_WORDS = "passw|pwd|passphrase"
LITERALS = ("true", "false", "null", "none", "nil", "yes", "no", "str", "string")

SHORTEST_WORD, LONGEST_WORD = 3, 12

_PREFIX_SUM_BLOCK_SIZE = 128


def with_candidates(
    text: Column, callback: Callable[[Column, Column], Column]
) -> Column:
    """Split text into candidates and the segments around them, and pass both to ``callback``.

    Each candidate has a ``value``, a ``start`` character offset, and ``before`` and ``after``
    context. There is one more segment than candidates; interleaving them reconstructs the text.
    """

    def split_text(full_text: Column, matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(full_text, CANDIDATE_PATTERN, -1))
        prefix_pattern = f"^{_ASSIGNMENT_PATTERN}"
        segments = F.zip_with(
            gaps.otherwise(F.array(full_text)),
            matches,
            lambda gap, match: F.concat_ws(
                "", gap, F.regexp_extract(match, prefix_pattern, 0)
            ),
        )
        values = F.transform(
            matches, lambda match: F.regexp_replace(match, prefix_pattern, "")
        )
        return let(
            lambda v, s: callback(_build_candidate_structs(v, s), s), values, segments
        )

    def match_and_split(full_text: Column) -> Column:
        return let(
            split_text,
            full_text,
            F.regexp_extract_all(full_text, F.lit(CANDIDATE_PATTERN), 0),
        )

    return let(
        match_and_split, F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))
    )


def extract_candidate_features(
    candidate: Column, path: Column, dictionary: Collection[str]
) -> Column:
    """Build a feature array from a candidate's length, characters, words, path and context."""
    value = candidate["value"]
    before = F.lower(candidate["before"])
    after = candidate["after"]
    length = F.length(value)
    path = F.lower(F.coalesce(path.cast("string"), F.lit("")))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.greatest(length, F.lit(1))

    features = [
        length,
        match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        match_ratio(r"[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^a-zA-Z0-9]"),
        _count_dictionary_chars(value, dictionary) / F.greatest(length, F.lit(1)),
        value.rlike(rf"(?<![\w-])(?:{VENDOR_PREFIXES})"),
        F.lower(value).isin(*LITERALS),
        path.rlike(SAMPLE_PATH_PATTERN),
        path.rlike(CONFIG_PATH_PATTERN),
        before.rlike(rf"(?:{SECRET_WORDS})\w*\W*$"),
        before.rlike(rf"(?:{NON_SECRET_WORDS})\d*\W*$"),
        before.rlike(rf"""(?:{PASSWORD_WORDS})\w*\W*[="'`]\s*$"""),
        before.rlike(r"[=:]\W*$"),
        F.lower(F.concat(before, after)).rlike(SECRET_WORDS),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _build_candidate_structs(values: Column, segments: Column) -> Column:
    def get_preceding_text(i: Column) -> Column:
        # Include the previous candidate: a long name, such as a config key, is itself a candidate.
        text = F.concat_ws("", F.get(values, i - 1), segments[i])
        # Collapse alignment whitespace so it cannot push the name out of the context window.
        return F.regexp_replace(text, r"[ \t]{2,}", " ")

    def build_structs(end_offsets: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                value.alias("value"),
                (end_offsets[i] - F.length(value)).alias("start"),
                F.right(get_preceding_text(i), F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(segments[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    lengths = F.transform(
        values, lambda value, i: F.length(segments[i]) + F.length(value)
    )
    return let(build_structs, let(_compute_prefix_sums, lengths))


def _compute_prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums, precomputing block totals to speed up long arrays."""

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)

    def build_prefix_sums(block_totals: Column) -> Column:
        def prefix_sum_at(_: Column, i: Column) -> Column:
            n_blocks = (i / _PREFIX_SUM_BLOCK_SIZE).cast("int")
            offset = i % _PREFIX_SUM_BLOCK_SIZE
            partial_block = F.slice(numbers, i - offset + 1, offset + 1)
            return sum_array(F.slice(block_totals, 1, n_blocks)) + sum_array(
                partial_block
            )

        return F.transform(numbers, prefix_sum_at)

    block_starts = F.sequence(
        F.lit(1), F.size(numbers) + 1, F.lit(_PREFIX_SUM_BLOCK_SIZE)
    )
    return let(
        build_prefix_sums,
        F.transform(
            block_starts,
            lambda start: sum_array(F.slice(numbers, start, _PREFIX_SUM_BLOCK_SIZE)),
        ),
    )


def _count_dictionary_chars(value: Column, dictionary: Collection[str]) -> Column:
    """Count the characters of ``value`` covered by dictionary words, ignoring case."""
    lookahead_pattern = F.lit(f"(?s)(?=([a-z]{{0,{LONGEST_WORD}}})).")
    lengths = F.sequence(F.lit(SHORTEST_WORD), F.lit(LONGEST_WORD))

    def longest_match_length(letters: Column) -> Column:
        def is_word(n: Column) -> Column:
            return (n <= F.length(letters)) & F.left(letters, n).isin(
                sorted(dictionary)
            )

        return F.coalesce(F.array_max(F.filter(lengths, is_word)), F.lit(0))

    def update_state(state: Column, letters: Column) -> Column:
        def build_state(remaining_chars: Column) -> Column:
            n_covered = state["covered"] + (remaining_chars > 0).cast("int")
            return F.struct(remaining_chars.alias("reach"), n_covered.alias("covered"))

        return let(
            build_state, F.greatest(state["reach"] - 1, longest_match_length(letters))
        )

    initial_state = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("covered"))
    lookaheads = F.regexp_extract_all(F.lower(value), lookahead_pattern, 1)
    return F.aggregate(lookaheads, initial_state, update_state)["covered"]
