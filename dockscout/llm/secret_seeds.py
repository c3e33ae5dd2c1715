"""Synthetic labelled findings for bootstrapping a secret model when no reviewed findings are available.

The data contrasts keys and user-chosen passwords with similar-looking non-secrets in code, configuration and prose,
with context on both sides. All values are generated from hashes and dictionary words. None is or was a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.llm.dictionary import build_dictionary
from dockscout.llm.secret_scan import (
    CONTEXT_CHARS,
    PROGRAMMING_WORDS,
    SecretModel,
    train_secret_model,
)
from dockscout.operators.frames import add_codegen_barrier, with_columns_evaluated_once

# Context templates. The tilde marks the position of the value, and WORDS is replaced with a few words of prose.
_KEY_LITERAL_TEMPLATES = (
    'token = "~"\n',
    'WORDS token = "~" WORDS',
    "API_KEY=~\n",
    '"client_secret": "~",\n',
    "aws_secret_access_key = ~\n",
    "auth: '~' }",
    'WORDS SECRET = "~"! WORDS',
    "  apiKey: ~\n",
    "?access_token=~&page=2",
    "Client(api_key='~')",
)
_KEY_MENTION_TEMPLATES = (
    "Authorization: Bearer ~\n",
    "-H 'Authorization: Basic ~' WORDS",
    "my token is ~ WORDS",
    "use the key ~.",
)
_QUOTED_PASSWORD_TEMPLATES = (
    'password = "~"\n',
    '"passphrase": "~",\n',
    "connect(passwd='~')",
    "'password' => '~',",
    'WORDS pwd: "~" WORDS',
    'PASSPHRASE="~"',
    "secret = '~'\n",
)
_UNQUOTED_PASSWORD_TEMPLATES = (
    "DB_PASS=~\n",
    "export PGPASSWORD=~",
    "-e ROOT_PASSWORD=~ WORDS",
    "  password: ~\n",
    "ftp://ops:~@host",
)
_INLINE_PASSWORD_TEMPLATES = (
    "password = ~\n",
    "--password=~ WORDS",
    "WORDS Password: ~ WORDS",
    "Uid=sa;Pwd=~;",
)
_VARIABLE_TEMPLATES = (
    "token = ~\n",
    "self.password = ~\n",
    "sorted(rows, key=~)\n",
    "login(user, password=~, retry)",
    "secret = ~;\n",
    "{auth: ~, WORDS",
    "key = ~ if WORDS",
    "key = ~ + 1\n",
    "if not token: ~\n",
    "user, passwd = ~ # WORDS",
    "(self, credentials=~):\n",
    "'password': ~,\n",
)
_LOOKUP_KEY_TEMPLATES = (
    'key = "~"\n',
    "get(key='~')",
    '"key": "~",\n',
    "sort_key: ~\n",
    "CACHE_KEY = '~'\n",
    "pad_token = '~'\n",
)
_SENTENCE_TEMPLATES = (
    "WORDS the secret: ~ WORDS",
    "The key: ~, WORDS",
    "WORDS password: ~ WORDS",
    "Token: ~'s WORDS",
)
_DIGEST_TEMPLATES = (
    "commit ~ WORDS",
    'sha256 = "~"\n',
    "checksum: ~\n",
    '"request_id": "~",',
    "ETag: ~",
    'image/png;base64,~">',
    "public_key = ~\n",
)
_GENERIC_TEMPLATES = (
    "~",
    "WORDS ~ WORDS",
    "see also\n~\n",
    "and then, ~.",
    "(~)",
    "| ~ |",
    'name = "~"\n',
    "result: ~ WORDS",
)
_DUMMY_SECRET_TEMPLATES = (
    'dummy_token = "~"\n',
    "example API_KEY=~",
    "fake password: ~\n",
    'token = "~"  # a sample',
)

# Document paths.
_SAMPLE_PATHS = ("tests/fixtures/login.py", "docs/setup.md", "examples/client.js")
_PRODUCTION_PATHS = (
    "",
    "web",
    "src/app/main.py",
    "forum.example.org",
    "deploy/.env",
    "config/production.yaml",
)
_ALL_PATHS = _SAMPLE_PATHS + _PRODUCTION_PATHS

# SQL expressions that build values from the random columns defined in ``_random_field_exprs``.
_PROVIDER_TOKEN_EXPRS = (
    "'AKIA' || upper(left(alphanumeric, 16))",
    "'ghp_' || left(alphanumeric, 36)",
    "'glpat-' || left(alphanumeric, 20)",
    "'xoxb-' || left(digits, 12) || '-' || left(alphanumeric, 24)",
    "'sk_live_' || left(alphanumeric, length)",
    "'AIza' || left(alphanumeric, 35)",
    "'eyJ' || left(alphanumeric, 33) || '.eyJ' || reverse(alphanumeric) || '.' || right(alphanumeric, 43)",
    "concat_ws(chr(10), '-----BEGIN PRIVATE KEY-----', repeat(base64, length - 15), '-----END PRIVATE KEY-----')",
)
_RANDOM_STRING_EXPRS = (
    "left(hex, length)",
    "upper(left(hex, length))",
    "left(alphanumeric, length)",
    "left(base64, length)",
    "concat_ws('-', left(hex, 8), substr(hex, 9, 4), substr(hex, 13, 4), substr(hex, 17, 4), right(hex, 12))",
)
_MIXED_PASSWORD_EXPRS = (
    "left(alphanumeric, 4 + length % 9) || left(digits, 1) || right(alphanumeric, 3)",
    "initcap(words[0]) || left(digits, 1 + length % 4) || '!'",
    "words[0] || left(digits, 1 + length % 4)",
    "translate(initcap(words[0]) || 'a' || words[1], 'aeios', '@310$')",
    "concat(left(alphanumeric, 3), '#', left(digits, 1), right(alphanumeric, 4), '*', left(letters, 2))",
)
_PLAIN_PASSWORD_EXPRS = (
    "words[0] || words[1]",
    "rpad(words[0], 6, 'y')",
    "left(digits, 6 + length % 5)",
)
_PASSPHRASE_EXPRS = (
    "concat_ws(' ', words)",
    "concat_ws('-', words)",
    "concat_ws(' ', initcap(words[0]), slice(words, 2, 3))",
)
_NUMBER_EXPRS = (
    "left(digits, 16)",
    "left(digits, length)",
    "left(digits, 8) || '-' || right(digits, 8)",
)
_IDENTIFIER_EXPRS = (
    "words[0] || initcap(words[1]) || initcap(words[2])",
    "words[0] || '_' || words[1]",
    "upper(words[0] || '_' || words[1])",
    "words[0] || words[1]",
    "'_' || words[0]",
    "initcap(words[0]) || initcap(words[1])",
    "concat_ws('_', words) || left(digits, 1)",
    "words[0] || '.' || words[1]",
    "elt(1 + length % 4, 'passwd', 'secret', words[0] || '_token', words[0] || '.password')",
)
_CODE_SNIPPET_EXPRS = (
    "concat(words[0], '.', words[1], '()')",
    "concat(words[0], '(self._', words[1], ')')",
    "concat(words[0], '[', left(digits, 1), ']')",
    "concat(words[0], initcap(words[1]), '(', words[2])",
    "concat('os.', words[0], '[')",
    "concat(words[0], '.', words[1], '.get(')",
    "concat(words[0], '64.', words[1], '(', left(digits, 2), ')')",
    "concat('(', words[0], '.', words[1])",
    "concat(left(letters, 2), elt(1 + length % 3, '_key_', '_token.', '.secret_'), words[0], '(', words[1], ')')",
    "concat('self._', left(letters, 2), '.', words[0], '(', left(digits, 1), ')[', right(digits, 1), ']')",
)
_PLACEHOLDER_EXPRS = (
    "'YOUR_' || upper(words[0]) || '_KEY_HERE'",
    "'your-' || words[0] || '-token'",
    "concat('$', '{', upper(words[0] || '_' || words[1]), '}')",
    "'$' || upper(words[0] || '_' || words[1])",
    "'<' || words[0] || '-' || words[1] || '>'",
    "'{{' || words[0] || '}}'",
    "'%(' || words[0] || ')s'",
    "repeat('x', length - 8)",
    "repeat('*', 8)",
    "'ghp_' || repeat('X', 36)",
    "concat_ws(elt(1 + length % 2, ' ', chr(10)), '-----BEGIN PRIVATE KEY-----', words, '-----END PRIVATE KEY-----')",
    "elt(1 + length % 3, 'changeme', 'password', '[redacted]')",
)
_PROMPT_EXPRS = (
    "concat_ws(' ', initcap(words[0]), words[1], 'password')",
    "concat_ws(' ', 'Password', words)",
)
_WORD_EXPRS = (
    "words[0] || words[1]",
    "initcap(words[0] || words[1])",
    "rpad(words[0], 7, 'e')",
    "words[0] || '-' || words[1]",
)
_LOCATION_EXPRS = (
    "concat_ws('/', words) || '/' || left(digits, 4)",
    "concat_ws('-', words) || '-' || left(digits, 2)",
    "'/' || concat_ws('/', words)",
    "concat_ws('.', split(left(digits, 4 + length % 6), ''))",
    "replace(initcap(concat_ws(' ', words)), ' ') || '2'",
)

# Each entry is (label, value expressions, context templates, paths). The label applies to any combination of them.
_FINDING_TEMPLATES = (
    (
        True,
        _PROVIDER_TOKEN_EXPRS,
        _KEY_LITERAL_TEMPLATES
        + _KEY_MENTION_TEMPLATES
        + _GENERIC_TEMPLATES
        + ("aws_access_key_id = ~\n",),
        _ALL_PATHS,
    ),
    (True, _RANDOM_STRING_EXPRS, _KEY_LITERAL_TEMPLATES, _ALL_PATHS),
    (
        True,
        _RANDOM_STRING_EXPRS,
        _KEY_MENTION_TEMPLATES
        + _DUMMY_SECRET_TEMPLATES
        + _UNQUOTED_PASSWORD_TEMPLATES
        + ('key = "~"\n',),
        _PRODUCTION_PATHS,
    ),
    (
        True,
        _MIXED_PASSWORD_EXPRS,
        _QUOTED_PASSWORD_TEMPLATES
        + _UNQUOTED_PASSWORD_TEMPLATES
        + _INLINE_PASSWORD_TEMPLATES,
        _ALL_PATHS,
    ),
    (
        True,
        _PLAIN_PASSWORD_EXPRS,
        _QUOTED_PASSWORD_TEMPLATES + _UNQUOTED_PASSWORD_TEMPLATES,
        _ALL_PATHS,
    ),
    (True, _PASSPHRASE_EXPRS, _QUOTED_PASSWORD_TEMPLATES, _ALL_PATHS),
    (
        False,
        _RANDOM_STRING_EXPRS + _NUMBER_EXPRS,
        _DIGEST_TEMPLATES + _GENERIC_TEMPLATES,
        _ALL_PATHS,
    ),
    (
        False,
        _RANDOM_STRING_EXPRS + _MIXED_PASSWORD_EXPRS,
        _DUMMY_SECRET_TEMPLATES,
        _SAMPLE_PATHS,
    ),
    (False, _IDENTIFIER_EXPRS + _WORD_EXPRS[2:3], _VARIABLE_TEMPLATES, _ALL_PATHS),
    (
        False,
        _CODE_SNIPPET_EXPRS,
        _VARIABLE_TEMPLATES + ("  password: ~\n", "API_KEY=~\n", "PASSWORD=~\n"),
        _ALL_PATHS,
    ),
    (
        False,
        _IDENTIFIER_EXPRS + _LOCATION_EXPRS + _PASSPHRASE_EXPRS,
        _LOOKUP_KEY_TEMPLATES
        + _KEY_LITERAL_TEMPLATES[:2]
        + _KEY_MENTION_TEMPLATES
        + _GENERIC_TEMPLATES,
        _ALL_PATHS,
    ),
    (
        False,
        _PLACEHOLDER_EXPRS + _PROMPT_EXPRS,
        _KEY_LITERAL_TEMPLATES
        + _QUOTED_PASSWORD_TEMPLATES
        + _UNQUOTED_PASSWORD_TEMPLATES
        + _GENERIC_TEMPLATES[:2],
        _ALL_PATHS,
    ),
    (False, _WORD_EXPRS, _SENTENCE_TEMPLATES, _ALL_PATHS),
)


def train_corpus_model(
    documents: DataFrame, findings: DataFrame | None = None
) -> SecretModel:
    """Train a model with a dictionary built from ``documents``, on reviewed ``findings`` or else on synthetic ones."""
    dictionary = tuple(
        dict.fromkeys((*PROGRAMMING_WORDS, *build_dictionary(documents)))
    )
    if findings is None:
        findings = generate_synthetic_findings(
            documents.sparkSession, dictionary=dictionary
        )
    return train_secret_model(findings, dictionary=dictionary)


def generate_synthetic_findings(
    spark: SparkSession,
    count: int = 8000,
    seed: int = 0,
    dictionary: Sequence[str] = PROGRAMMING_WORDS,
) -> DataFrame:
    """Generate ``count`` findings in the schema that ``train_secret_model`` expects. Nearly half are secrets."""
    labels, values, contexts, paths = zip(*_FINDING_TEMPLATES)
    exprs_by_column = {
        "is_secret": [str(label) for label in labels],
        "value": [_random_choice_sql(choices, "value") for choices in values],
        "around": [_random_literal_sql(choices, "around") for choices in contexts],
        "path": [_random_literal_sql(choices, "path") for choices in paths],
    }
    row_seeds = spark.range(count, numPartitions=1).select(
        F.xxhash64("id", F.lit(seed)).alias("lot")
    )
    random_fields = with_columns_evaluated_once(
        row_seeds,
        **{name: F.expr(sql) for name, sql in _random_field_exprs(dictionary).items()},
    )
    findings = with_columns_evaluated_once(
        add_codegen_barrier(random_fields),
        **{
            name: F.expr(_random_choice_sql(exprs, "kind"))
            for name, exprs in exprs_by_column.items()
        },
    )
    context_parts = "split(replace(around, 'WORDS', prose), '~')"
    before = f"right({context_parts}[0], {CONTEXT_CHARS}) AS before"
    after = f"left({context_parts}[1], {CONTEXT_CHARS}) AS after"
    return findings.selectExpr(
        "path", before, "value", after, "boolean(is_secret) AS is_secret"
    )


def _random_choice_sql(choices: Sequence[str], salt: str) -> str:
    return f"elt(1 + {_random_int_sql(len(choices), salt)}, {', '.join(choices)})"


def _random_literal_sql(choices: Sequence[str], salt: str) -> str:
    return f"split({'^'.join(choices)!r}, '[\\\\^]')[{_random_int_sql(len(choices), salt)}]"


def _random_int_sql(bound: int, salt: str) -> str:
    return f"int(pmod(xxhash64(lot, '{salt}'), {bound}))"


def _random_field_exprs(dictionary: Sequence[str]) -> dict[str, str]:
    """Return SQL expressions for the random columns. Half the rows reverse their words to simulate unknown words."""
    hexadecimal = "sha2(string(lot), 512)"
    base64 = f"regexp_replace(base64(unhex({hexadecimal})), '[^a-zA-Z0-9+/]', '')"
    word = f"split('{' '.join(dictionary)}', ' ')[int(pmod(xxhash64(lot, place), {len(dictionary)}))]"
    maybe_reverse = (
        f"word -> if({_random_int_sql(2, 'known')} = 0, word, reverse(word))"
    )
    return {
        "length": f"16 + {_random_int_sql(49, 'length')}",
        "hex": hexadecimal,
        "base64": base64,
        "alphanumeric": f"regexp_replace({base64}, '[+/]', '')",
        "letters": f"lower(regexp_replace({base64}, '[^a-zA-Z]', ''))",
        "digits": f"regexp_replace({hexadecimal}, '[a-f]', '')",
        "words": f"transform(transform(sequence(1, 4), place -> {word}), {maybe_reverse})",
        "prose": _random_literal_sql(
            (
                "and so it was",
                "of all that",
                "is what they say",
                "We never knew",
                "in 2010",
            ),
            "prose",
        ),
    }
