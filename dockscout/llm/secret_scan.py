"""Detect credentials in documents: broad regexes find candidates, and a random forest filters out false positives.

The features are a candidate's length, character transitions, dictionary coverage, document path and surrounding
words. The forest is trained on labelled findings and then evaluated as a SQL expression, so a scan is a single pass
of built-in functions with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockscout.llm.dictionary import count_dictionary_chars
from dockscout.llm.forest import RandomForest, train_forest
from dockscout.operators.frames import with_columns_evaluated_once
from dockscout.storage import materialize

MASK = "[SECRET]"
CONTEXT_CHARS = 48

# Words that are common in identifiers but may be missing from a dictionary built from prose.
PROGRAMMING_WORDS = tuple(
    """access account admin api application auth base build cache change client config content create current data
    default docs dummy environ example factory false file from get handler here image index insert key load local main
    manager model name none null page password placeholder private provider public read redacted replace request
    required response sample secret server service session settings source static store string test token true update
    user util value version view your""".split()
)

# Prefixes of well-known providers' keys, JSON web tokens and PEM blocks with encoded content.
_ISSUER_PREFIX_PATTERN = (
    r"^(?:A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|hf_|npm_|eyJ"
    r"|-----BEGIN(?s:.*?)[A-Za-z0-9+/]{32})"
)
_PASSWORD_NAME_PATTERN = r"(?i:pass(?:word|wd|phrase)?|pwd|secret)"
_SECRET_NAME_PATTERN = (
    rf"(?i:{_PASSWORD_NAME_PATTERN}|token|key|auth|credentials?|bearer|basic)"
)
_NON_SECRET_NAME_PATTERN = r"(?i:sha\d*|md5|hash|checksum|digest|commit|revision|etag|integrity|id|version|base64|public.?key)"
_PLACEHOLDER_WORD_PATTERN = r"(?i)example|sample|dummy|fake|placeholder"
_SAMPLE_PATH_PATTERN = (
    r"(?i)(?:^|[/_.-])(?:tests?|fixtures?|examples|samples?|docs?|lock)(?:$|[/_.-])"
)
_CONFIG_PATH_PATTERN = r"(?i)(?:^|[/_.-])(?:env|config|settings|secrets?|credentials|deploy|ya?ml|ini|pem)(?:$|[/_.-])"
_PLACEHOLDER_VALUE_PATTERN = r"(?i)^your|^change|here\z|redacted|(?:^|[\W_])(?:pass(?:word|wd|phrase)?|secret|token|key)(?:[\W_]|\z)"

# Prefixes that are matched together with a value: an assignment operator or the user name in a URL.
_ASSIGNMENT_PATTERN = (
    r"""["']?+\]?+[ \t]*+(?:=>|:=|[:=](?![:=]))[ \t]*+(?:[bru]?["'])?+"""
)
_URL_USER_PATTERN = r"://[^\s:/@]*+:"
_VALUE_PREFIX_PATTERN = rf"\A(?:{_URL_USER_PATTERN}|{_ASSIGNMENT_PATTERN})"

# No pattern limits the match length. Quantifiers are possessive and stop where the next match attempt could start, so
# matching runs in linear time and cannot overflow the stack.
_STANDALONE_PATTERNS = (
    # A PEM private key, up to its END line or, if that is missing, the end of its base64 lines.
    r"-----BEGIN (?:[A-Z0-9]++ (?<!PRIVATE ))*+PRIVATE KEY[A-Z ]*+-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z0-9 ]++-----|(?:(?:\s|\\[rn])++[A-Za-z0-9+/=]{16,}+)++)",
    # A JSON web token.
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+",
    # A long run of base64 or base64url characters that is not a plain word.
    r"(?<![+/])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z])|A[KS]IA)(?:[\w+/]++|-(?!----BEGIN ))++"
    rf"(?:(?<!{_SECRET_NAME_PATTERN})==?+(?![\w+/-]))?",
)
_PREFIXED_PATTERNS = (
    # A password in a URL, or a value assigned to a credential-like name, either quoted or up to the next delimiter.
    rf"{_URL_USER_PATTERN}[^\s/@]++(?=@)",
    rf"(?<={_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}(?!-----BEGIN )"
    r"""(?:(?<=")[^"\n]{4,}+(?=")|(?<=')[^'\n]{4,}+(?=')|(?:[^\s"',;&]|&(?!\w++=)){6,}+)""",
)
CANDIDATE_PATTERN = (
    rf"(?:(?<![\w-])|(?=-----BEGIN ))(?=[\w+/-])(?:{'|'.join(_STANDALONE_PATTERNS)})"
    rf"""|(?=[ \t"':=\]])(?<=\w)(?=["'\]]*+[ \t]*+[:=])(?:{"|".join(_PREFIXED_PATTERNS)})"""
)


@dataclass(frozen=True)
class SecretModel:
    """Classifier that labels a candidate as a secret when the forest's vote share is at least ``threshold``."""

    forest: RandomForest
    dictionary: Sequence[str] = PROGRAMMING_WORDS
    threshold: float = 0.5


def train_secret_model(
    findings: DataFrame,
    max_findings: int = 20_000,
    num_trees: int = 25,
    max_depth: int = 12,
    dictionary: Sequence[str] = PROGRAMMING_WORDS,
) -> SecretModel:
    """Train a model on reviewed findings with ``path``, ``before``, ``value``, ``after`` and the label ``is_secret``.

    ``list_findings`` returns these columns. Findings are deduplicated and at most ``max_findings`` are sampled by hash.
    Unlabelled findings are dropped and null strings are treated as empty. Both classes must be present.
    """
    string_columns = [
        F.coalesce(name, F.lit("")).alias(name)
        for name in ("path", "before", "value", "after")
    ]
    labelled = (
        findings.select(*string_columns, F.col("is_secret").alias("label"))
        .dropna()
        .distinct()
    )
    sample = labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_findings)
    features = _extract_features(
        F.col("path"), F.struct("before", "value", "after"), dictionary
    )
    examples = materialize(sample.select(features.alias("features"), "label"))
    if examples.select("label").distinct().count() < 2:
        raise ValueError(
            "Training needs both true secrets and false positives among the findings."
        )
    return SecretModel(train_forest(examples, num_trees, max_depth), dictionary)


def scan_secrets(
    documents: DataFrame, model: SecretModel, path_col: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``n_candidates``, the detected ``secrets`` and the ``redacted`` text for each row.

    Each secret is a ``(start, stop, score)`` struct with zero-based code point offsets. ``path_col`` names the column
    holding the document's source path. Null or empty text has no candidates and is returned unchanged, and a null path
    is treated as empty. Duplicate rows are returned individually, empty input produces empty output, and other columns
    are ignored. There is no length limit on texts or secrets.
    """
    return _scan_documents(
        documents.select("doc_id", "text", path_col), model, path_col
    ).selectExpr(
        "row.doc_id",
        "bigint(size(findings)) AS n_candidates",
        "transform(filter(findings, f -> f.is_secret), f -> struct(f.start, f.stop, f.score)) AS secrets",
        "redacted",
    )


def list_findings(
    documents: DataFrame, model: SecretModel, path_col: str = "source"
) -> DataFrame:
    """Return one row per candidate with its context and the model's prediction, for manual review and training."""
    scanned = _scan_documents(
        documents.select("doc_id", "text", path_col), model, path_col
    )
    return scanned.select("row.doc_id", "path", F.inline("findings"))


def redact_secrets(
    documents: DataFrame, model: SecretModel, path_col: str = "source"
) -> DataFrame:
    """Mask secrets, preserving all rows and columns. If present, ``n_chars`` is recomputed where the text changed."""
    row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in documents.columns:
        changed = F.col("redacted") != F.col("row.text")
        row = row.withField(
            "n_chars",
            F.when(changed, F.length("redacted")).otherwise(F.col("row.n_chars")),
        )
    return with_columns_evaluated_once(
        _scan_documents(documents, model, path_col), masked=row
    ).select("masked.*")


def _scan_documents(
    documents: DataFrame, model: SecretModel, path_col: str
) -> DataFrame:
    """Return each input ``row`` with its ``findings`` and ``redacted`` text.

    Each text is split into n candidate ``values`` and the n + 1 ``gaps`` around them.
    """
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    values = F.col("values")
    gaps = F.col("gaps")

    def with_context(value: Column, index: Column) -> Column:
        before = F.right(
            F.concat_ws("", F.get(values, index - 1), gaps[index]), F.lit(CONTEXT_CHARS)
        )
        after = F.left(gaps[index + 1], F.lit(CONTEXT_CHARS))
        return F.struct(
            before.alias("before"), value.alias("value"), after.alias("after")
        )

    df = documents.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
    )
    df = with_columns_evaluated_once(
        df, matches=F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)
    )
    unmatched = F.when(F.size("matches") > 0, F.split(text, CANDIDATE_PATTERN))
    df = with_columns_evaluated_once(
        df,
        values=F.transform(
            "matches", lambda match: F.regexp_replace(match, _VALUE_PREFIX_PATTERN, "")
        ),
        gaps=F.zip_with(
            unmatched,
            "matches",
            lambda gap, match: F.concat_ws(
                "", gap, F.regexp_extract(match, _VALUE_PREFIX_PATTERN, 0)
            ),
        ),
    )
    df = with_columns_evaluated_once(
        df,
        candidates=F.transform(values, with_context),
        stops=_prefix_sums(
            F.transform(
                values, lambda value, index: F.length(gaps[index]) + F.length(value)
            )
        ),
    )
    features = F.transform(
        "candidates",
        lambda candidate: _extract_features(F.col("path"), candidate, model.dictionary),
    )
    scores = F.expr(
        f"transform(features, feature -> {model.forest.vote_share_sql('feature')})"
    )
    df = with_columns_evaluated_once(df.withColumn("features", features), scores=scores)
    findings_sql = f"""transform(candidates, (candidate, i) -> struct(
        stops[i] - length(candidate.value) AS start, stops[i] AS stop, candidate.before, candidate.value,
        candidate.after, scores[i] AS score, scores[i] >= {model.threshold} AS is_secret))"""
    masked_values = F.transform(
        "findings",
        lambda finding: F.when(finding["is_secret"], MASK).otherwise(finding["value"]),
    )
    masked_text = F.array_join(
        F.zip_with(gaps, masked_values, lambda gap, value: F.concat_ws("", gap, value)),
        "",
    )
    redacted = F.coalesce(masked_text, F.col("row.text").cast("string"))
    return with_columns_evaluated_once(df, findings=F.expr(findings_sql)).withColumn(
        "redacted", redacted
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending one sum at a time would take quadratic time."""
    steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - offset), F.lit(0)),
        )

    return F.aggregate(steps, values, add_shifted)


def _extract_features(
    path: Column, candidate: Column, dictionary: Sequence[str]
) -> Column:
    """Build a candidate's feature vector. Used for both training and inference."""
    before = candidate["before"]
    value = candidate["value"]
    after = candidate["after"]
    length = F.greatest(F.length(value), F.lit(1))
    in_url = before.endswith(":") & after.startswith("@")

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = {
        "length": length,
        "changes of character class": match_ratio(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"
        ),
        "steps to the same character": match_ratio(r"(.)(?=\1)"),
        "steps from digit to digit": match_ratio(r"\d(?=\d)"),
        "steps between letters and digits": match_ratio(
            r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"
        ),
        "steps between vowels and consonants": match_ratio(
            r"(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"
        ),
        "spaces": F.regexp_count(value, F.lit(" ")),
        "dictionary coverage": count_dictionary_chars(value, dictionary) / length,
        "known issuer": value.rlike(_ISSUER_PREFIX_PATTERN),
        "shaped like a call or a template": value.rlike(
            r"\A(?:[A-Za-z_][\w.]*+[(\[]|[$%<{\[()\]*])"
        ),
        "shaped like a joined name": value.rlike(r"\A[A-Za-z]*+[._][A-Za-z._]++\d?\z"),
        "speaks of a secret": value.rlike(_PLACEHOLDER_VALUE_PATTERN),
        "path of samples": path.rlike(_SAMPLE_PATH_PATTERN),
        "path of settings": path.rlike(_CONFIG_PATH_PATTERN),
        "named like a secret": before.rlike(
            rf"{_SECRET_NAME_PATTERN}(?: is)?\W++[bru]?\W?\z"
        )
        | in_url,
        "named like a password": before.rlike(
            rf"{_PASSWORD_NAME_PATTERN}{_ASSIGNMENT_PATTERN}\z"
        )
        | in_url,
        "named like a digest or id": before.rlike(
            rf"{_NON_SECRET_NAME_PATTERN}\W{{1,8}}\z"
        ),
        "in quotes": before.rlike(r"""["']\z""")
        & (F.right(before, F.lit(1)) == F.left(after, F.lit(1))),
        "set as in a shell or a URL": before.rlike(r"[A-Z]=\z") | in_url,
        "after a colon": before.rlike(r"\w:\s*+\z"),
        "ends its line": after.rlike(r"""\A["']?[ \t]*+(?:[\r\n#]|\z)"""),
        "called a placeholder": F.concat_ws(" ", before, after).rlike(
            _PLACEHOLDER_WORD_PATTERN
        ),
    }
    return F.array(*(feature.cast("double") for feature in features.values()))
