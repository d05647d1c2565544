"""Generate synthetic training examples for a corpus that has no reviewed findings yet.

Synthetic credentials and hard negatives are embedded in text sampled from the corpus, so the model
learns what is typical for that corpus. Every value is derived from a hash; none is a real
credential.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpanel.llm.documents import bounded_sample, text_hash
from roadpanel.llm.secret_candidates import CONTEXT_CHARS, LITERALS
from roadpanel.runtime import stage


class _ExampleSpec(NamedTuple):
    """Specification for one kind of synthetic example.

    ``value`` is a SQL expression over ``words``, an integer ``n``, and the pseudorandom strings
    ``hex``, ``mixed`` and ``digits``.
    """

    is_secret: bool
    leads: tuple[str, ...]
    value: str


_BARE_PREFIXES = ("", "", "(", '"')
_SECRET_PREFIXES = (
    "password=",
    "passwd: ",
    "DB_PASSWORD = '",
    'token = "',
    "access_token=",
    'api_key: "',
    "SECRET_KEY=",
    '"client_secret": "',
    "Authorization: Bearer ",
)
_PASSWORD_PREFIXES = ("password=", "pwd = ", "DB_PASSWORD = '", 'passphrase: "')
_MENTION_PREFIXES = (
    "key: ",
    "Author: ",
    'keywords: "',
    "max_tokens=",
    "sort_key = ",
    "secret: ",
)
_IDENTIFIER_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    "md5=",
    '"id": "',
    "uuid: ",
    "ETag: ",
)
_CONFIG_PREFIXES = ("name=", 'class = "', "Note: ", "file: ", "user = '")
_GENERAL_PREFIXES = _BARE_PREFIXES * 3 + _SECRET_PREFIXES + _CONFIG_PREFIXES
_NON_SECRET_PREFIXES = _BARE_PREFIXES * 3 + _IDENTIFIER_PREFIXES + _CONFIG_PREFIXES

_UUID_SQL = (
    "regexp_replace(hex, '^(.{8})(.{4})(.{4})(.{4})(.{12}).*', '$1-$2-$3-$4-$5')"
)

_EXAMPLE_SPECS = (
    _ExampleSpec(True, _SECRET_PREFIXES, "left(hex, 12 + n % 53)"),
    _ExampleSpec(True, _SECRET_PREFIXES, "upper(left(hex, 12 + n % 53))"),
    _ExampleSpec(True, _SECRET_PREFIXES, "left(mixed, 8 + n % 33)"),
    _ExampleSpec(
        True,
        _SECRET_PREFIXES,
        "initcap(words[9]) || words[10] || left(digits, 2 + n % 4) || '!'",
    ),
    _ExampleSpec(
        True,
        _SECRET_PREFIXES,
        "left(hex, 8 + n % 16) || substr('!#$%&*.?', 1 + n % 6, 1 + n % 3)",
    ),
    _ExampleSpec(True, _GENERAL_PREFIXES, "'AKIA' || upper(left(mixed, 16))"),
    _ExampleSpec(
        True,
        _GENERAL_PREFIXES,
        "array('ghp_', 'sk_live_', 'AIza', 'glpat-')[n % 4] || left(mixed, 32)",
    ),
    _ExampleSpec(
        True, _GENERAL_PREFIXES, "'xoxb-' || left(digits, 12) || '-' || left(mixed, 24)"
    ),
    _ExampleSpec(
        True,
        _GENERAL_PREFIXES,
        "'eyJ' || left(mixed, 20) || '.eyJ' || reverse(mixed) || '.' || mixed",
    ),
    _ExampleSpec(
        True,
        _BARE_PREFIXES,
        "'-----BEGIN PRIVATE KEY-----\n' || repeat(mixed || '\n', 1 + n % 4)",
    ),
    _ExampleSpec(False, _IDENTIFIER_PREFIXES, "left(hex, array(32, 40, 64)[n % 3])"),
    _ExampleSpec(False, _NON_SECRET_PREFIXES, _UUID_SQL),
    _ExampleSpec(False, _NON_SECRET_PREFIXES, "left(digits, 8 + n % 13)"),
    _ExampleSpec(
        False, _NON_SECRET_PREFIXES, "left(array_join(words, ''), 8 + n % 24)"
    ),
    _ExampleSpec(
        False, _BARE_PREFIXES, "initcap(left(array_join(words, ''), 16 + n % 12))"
    ),
    _ExampleSpec(
        False, _BARE_PREFIXES, "upper(left(array_join(words, ''), 16 + n % 12))"
    ),
    _ExampleSpec(
        False,
        _NON_SECRET_PREFIXES,
        "array_join(slice(words, 9, 4), substr('_-/', 1 + n % 3, 1))",
    ),
    _ExampleSpec(
        False,
        _NON_SECRET_PREFIXES,
        "array_join(slice(words, 9, 3), '-') || '-' || left(digits, 4)",
    ),
    _ExampleSpec(
        False,
        _NON_SECRET_PREFIXES,
        "replace(initcap(array_join(slice(words, 9, 4), ' ')), ' ')",
    ),
    _ExampleSpec(
        False, _SECRET_PREFIXES, "repeat(substr('xX*0', 1 + n % 4, 1), 8 + n % 29)"
    ),
    _ExampleSpec(
        False,
        _SECRET_PREFIXES,
        "array('YOUR_API_KEY_HERE', '<insert-token>', 'placeholder')[n % 3]",
    ),
    _ExampleSpec(
        False,
        _SECRET_PREFIXES,
        "array('${DB_PASSWORD}', 'config.secret', 'getAuthToken()')[n % 3]",
    ),
    _ExampleSpec(
        True,
        _SECRET_PREFIXES,
        "left(words[9] || words[10], 3 + n % 5) || left(digits, 1 + n % 2)",
    ),
    _ExampleSpec(True, _SECRET_PREFIXES, "left(mixed, 4 + n % 4)"),
    _ExampleSpec(
        True,
        _SECRET_PREFIXES,
        "left(hex, n % 7) || substr(',;:=', 1 + n % 4, 1) || right(mixed, 6)",
    ),
    _ExampleSpec(
        True, _PASSWORD_PREFIXES, "array_join(slice(words, 9, 1 + n % 5), ' ')"
    ),
    _ExampleSpec(True, _PASSWORD_PREFIXES, "left(digits, 3 + n % 6)"),
    _ExampleSpec(
        True,
        _MENTION_PREFIXES,
        "array_join(slice(words, 9, 3), ' ') || ' AKIA' || left(mixed, 16)",
    ),
    _ExampleSpec(
        False,
        _SECRET_PREFIXES + _PASSWORD_PREFIXES,
        f"array{LITERALS}[n % {len(LITERALS)}]",
    ),
    _ExampleSpec(
        False,
        _SECRET_PREFIXES + _PASSWORD_PREFIXES,
        f"initcap(array{LITERALS}[n % {len(LITERALS)}])",
    ),
    _ExampleSpec(
        False, _SECRET_PREFIXES, "repeat(substr('xX*.', 1 + n % 4, 1), 3 + n % 5)"
    ),
    _ExampleSpec(
        False,
        _MENTION_PREFIXES,
        "if(n % 2 = 0, words[9], initcap(words[9])) || left('.', n % 3 - 1)",
    ),
    _ExampleSpec(
        False,
        _MENTION_PREFIXES,
        "array_join(slice(words, 9, 1 + n % 5), substr(' _', 1 + n % 2, 1))",
    ),
    _ExampleSpec(False, _MENTION_PREFIXES, "left(digits, 1 + n % 5)"),
)

_CONFIG_PATHS = (".env", "config/production.yml", "deploy/settings.py", "src/client.js")
_SAMPLE_PATHS = ("tests/fixtures.py", "docs/usage.md", "README.md", "src/client.js")

_WORDS_PER_CONTEXT = 24
_FALLBACK_TEXT = "these ordinary words stand in for a document that has none of its own"


def generate_synthetic_findings(
    documents: DataFrame, n_contexts: int = 200
) -> DataFrame:
    """Generate one labelled finding per spec for each of up to ``n_contexts`` distinct texts.

    The first words of each text provide the context; texts without words use neutral fallback text.
    Sampling is hash-based, so duplicates and partitioning do not affect the result.
    """
    text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).otherwise(
        _FALLBACK_TEXT
    )
    sample = _sample_distinct_texts(documents, n_contexts).withColumn("text", text)
    # Pad short texts by repetition so every context has the full number of words.
    words = F.slice(
        F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0), 1, _WORDS_PER_CONTEXT
    )
    words = F.slice(
        F.flatten(F.array_repeat(words, _WORDS_PER_CONTEXT)), 1, _WORDS_PER_CONTEXT
    )
    spec_index = F.explode(F.sequence(F.lit(0), F.lit(len(_EXAMPLE_SPECS) - 1))).alias(
        "kind"
    )
    contexts = sample.select("seed", words.alias("words"), spec_index)

    random_hex = F.sha2(F.concat_ws(":", "seed", "kind"), 512)
    random_cols = {
        "hex": random_hex,
        "mixed": F.left(
            F.regexp_replace(F.base64(F.unhex(random_hex)), r"\W", ""), F.lit(48)
        ),
        "digits": F.translate(random_hex, "abcdef", "135790"),
        "n": _draw("number", 1_000_000),
    }
    is_secret = _select_by_kind(F.lit(spec.is_secret) for spec in _EXAMPLE_SPECS)
    # Add noise: half the findings have no path, and some paths contradict the label.
    use_config_path = is_secret == (_draw("misleading", 4) > 0)
    path = F.when(use_config_path, _choose_option(_CONFIG_PATHS)).otherwise(
        _choose_option(_SAMPLE_PATHS)
    )
    prefix = _select_by_kind(_choose_option(spec.leads) for spec in _EXAMPLE_SPECS)
    before = F.concat_ws(" ", F.slice("words", 1, 8), prefix)
    after = F.concat_ws(" ", F.lit(""), F.slice("words", 15, 8))
    return stage(contexts.withColumns(random_cols)).select(
        _select_by_kind(F.expr(spec.value) for spec in _EXAMPLE_SPECS).alias("value"),
        F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(after, F.lit(CONTEXT_CHARS)).alias("after"),
        F.when(_draw("has path", 2) > 0, path).alias("path"),
        is_secret.alias("is_secret"),
    )


def _sample_distinct_texts(documents: DataFrame, n_texts: int) -> DataFrame:
    """Sample up to ``n_texts`` distinct texts, using each text's hash as its ``seed``.

    For texts outside the sample, only the hashes are shuffled.
    """
    hashes = stage(documents.select(text_hash()).distinct())
    sampled_hashes = F.broadcast(bounded_sample(hashes, ["text_hash"], n_texts))
    texts = documents.select(text_hash(), "text").join(sampled_hashes, "text_hash")
    return texts.groupBy(F.col("text_hash").alias("seed")).agg(
        F.min("text").alias("text")
    )


def _draw(salt: str, n: int) -> Column:
    return F.pmod(F.xxhash64("seed", "kind", F.lit(salt)), F.lit(n)).cast("int")


def _choose_option(options: tuple[str, ...]) -> Column:
    joined = "|".join(options)
    return F.split(F.lit(joined), r"\|")[_draw(joined, len(options))]


def _select_by_kind(values: Iterable[Column]) -> Column:
    return F.array(*values)[F.col("kind")]
