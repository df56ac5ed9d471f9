"""Language identification by Bayesian fusion of a document's text, markup and URL.

    P(language | evidence)  ~  P(text | language) * P(declared | language) * P(language | suffix, domain, host)

Only the text model needs labels. The other two factors are estimated from the input corpus by aggregating its
text-only posteriors. Priors are smoothed hierarchically: host towards domain, domain towards suffix, and suffix
towards the corpus. A declared language is weighted by how well it agrees with the texts in the corpus. Each document
is excluded from the aggregates used to score it (leave-one-out), so no evidence is counted twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.columns import evaluate_once
from tradelake.llm.frames import stored, bind_once, text_or_empty
from tradelake.llm.language_model import TextModel, score_texts
from tradelake.operators.joins import join_lookup

UNDETERMINED = "und"
# Smoothing pseudo-count: a parent level's prior has the weight of this many documents at the level below.
PRIOR_DOCUMENTS = 10.0
# Prior probability that a declared language is correct, before observing the corpus.
DECLARED_RELIABILITY = 0.9
# Trigrams overlap and texts are repetitive, so the effective sample size is a third of the count, capped at this value.
MAX_INDEPENDENT_TRIGRAMS = 50.0
# A text whose fraction of known trigrams is below this threshold matches none of the model's languages.
MIN_FAMILIARITY = 0.5

# Second-level labels under which country codes register domains, as in example.co.uk.
_REGISTRY_LABELS = "ac|co|com|edu|gov|net|org"
_SUFFIX = rf"(?:(?:{_REGISTRY_LABELS})\.[a-z]{{2}}|[a-z][a-z0-9-]*)"
_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_DECLARED = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)"""
_NON_CONTENT_HTML = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"
)
_DOMAIN_LEVELS = ["suffix", "domain", "host"]


def extract_page_evidence(html: Column, url: Column) -> list[Column]:
    """Extract ``text``, ``declared`` and ``url`` from a web page, stripping markup, scripts and navigation."""
    text = F.regexp_replace(text_or_empty(html), _NON_CONTENT_HTML, " ")
    return [
        text.alias("text"),
        F.regexp_extract(html, _DECLARED, 1).alias("declared"),
        url.alias("url"),
    ]


def identify_languages(
    documents: DataFrame,
    model: TextModel,
    carried: Sequence[str] = ("doc_id",),
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Identify each row's language from ``text``, ``declared`` (a language tag) and ``url`` (or any site name).

    Returns the ``carried`` passthrough columns, ``language``, its posterior ``confidence``, ``text_language`` (the
    text-only prediction), ``declared_language``, ``host`` and ``kept``: whether the language is in ``wanted`` (default:
    all model languages) with at least ``min_confidence``. These overwrite passthrough columns of the same name.

    Texts are scored in full. A text that is null, has no letters or resembles no other training text is ``und`` with
    confidence 0 and is not kept; a language's only training text is exempt from the resemblance check. Null or
    malformed tags are ignored, and rows without a URL share one prior. Ties are broken alphabetically by language.
    Duplicate rows are each scored and counted. Empty input produces empty output.
    """
    host = F.rtrim(
        F.regexp_extract(F.lower(text_or_empty("url")), _HOST, 1), F.lit(".")
    )
    evidence = documents.select(
        F.struct(*carried).alias("row"),
        "text",
        F.regexp_extract(
            F.lower(text_or_empty("declared")), r"^\s*([a-z]{2,3})(?![a-z])", 1
        ).alias("tag"),
        F.regexp_extract(host, rf"\.({_SUFFIX})$", 1).alias("suffix"),
        F.coalesce(
            F.regexp_substr(host, F.lit(rf"(?<![^.])[^.]+\.{_SUFFIX}$")), host
        ).alias("domain"),
        host.alias("host"),
    )
    scored = stored(_with_text_evidence(score_texts(evidence, model)))
    posteriors = _with_posterior(scored, model.languages)

    names = F.lit(model.languages).cast("array<string>")

    def predict_language(probs_col: str) -> Column:
        best = F.get(
            names, F.array_position(probs_col, F.array_max(probs_col)).cast("int") - 1
        )
        return F.when(F.col("readable"), best).otherwise(UNDETERMINED)

    language = predict_language("posterior")
    confidence = F.when(F.col("readable"), F.array_max("posterior")).otherwise(0.0)
    is_wanted = language.isin(*(model.languages if wanted is None else wanted))
    output_row = (
        F.col("row")
        .withField("language", language)
        .withField("confidence", confidence)
        .withField("text_language", predict_language("votes"))
        .withField("declared_language", F.nullif("tag", F.lit("")))
        .withField("host", F.nullif("host", F.lit("")))
        .withField("kept", is_wanted & (confidence >= min_confidence))
    )
    return posteriors.select(output_row.alias("row")).select("row.*")


def _with_text_evidence(scored: DataFrame) -> DataFrame:
    """Add ``readable``, the temperature-scaled log likelihoods as ``evidence``, and the text posterior as ``votes``."""
    readable = (F.col("n_trigrams") > 0) & (F.col("familiarity") >= MIN_FAMILIARITY)
    temperature = 3 + F.col("n_trigrams") / MAX_INDEPENDENT_TRIGRAMS
    evidence = F.transform("log_likelihoods", lambda value: value / temperature)
    votes = F.transform(_softmax(evidence), lambda prob: prob * readable.cast("double"))
    return scored.select(
        "row",
        "tag",
        *_DOMAIN_LEVELS,
        evaluate_once(readable=readable, evidence=evidence, votes=votes),
    )


def _with_posterior(scored: DataFrame, languages: list[str]) -> DataFrame:
    """Aggregate the votes by tag, suffix, domain and host, and add each row's ``posterior``."""
    num_languages = len(languages)
    votes = F.col("votes")

    def sum_votes(df: DataFrame, name: str, *keys: str) -> DataFrame:
        sums = F.array(
            *(F.coalesce(F.sum(votes[i]), F.lit(0.0)) for i in range(num_languages))
        )
        return df.groupBy(*keys).agg(sums.cast("array<double>").alias(name))

    sites = stored(sum_votes(scored, "votes", *_DOMAIN_LEVELS, "tag"))
    corpus_votes, declared_votes = (
        F.lit(sum_votes(df, "votes").first()[0]).cast("array<double>")
        for df in (sites, sites.filter("tag <> ''"))
    )
    context = sites.drop("votes")
    for key in ("tag", *_DOMAIN_LEVELS):
        context = join_lookup(context, sum_votes(sites, f"{key}_votes", key), [key])
    joined = join_lookup(
        scored.drop("suffix", "domain"),
        stored(context.drop("suffix", "domain")),
        ["host", "tag"],
    )

    def leave_one_out(sums: Column | str) -> Column:
        return F.zip_with(
            sums,
            votes,
            lambda total, row_vote: F.greatest(total - row_vote, F.lit(0.0)),
        )

    prior = F.array_repeat(F.lit(1 / max(num_languages, 1)), num_languages)
    for sums in (corpus_votes, *(f"{level}_votes" for level in _DOMAIN_LEVELS)):
        prior = _normalize(
            F.zip_with(
                leave_one_out(sums),
                prior,
                lambda count, parent: count + PRIOR_DOCUMENTS * parent,
            )
        )

    def get_tag_prior(language: Column) -> Column:
        error_prob = (1 - DECLARED_RELIABILITY) / max(num_languages, 1)
        return F.when(language == F.col("tag"), DECLARED_RELIABILITY).otherwise(
            error_prob
        )

    names = F.lit(languages).cast("array<string>")
    tag_counts = F.zip_with(
        leave_one_out("tag_votes"),
        names,
        lambda count, language: count + PRIOR_DOCUMENTS * get_tag_prior(language),
    )
    tag_likelihood = F.zip_with(
        tag_counts,
        leave_one_out(declared_votes),
        lambda count, total: count / (total + PRIOR_DOCUMENTS),
    )
    metadata_weights = F.when(F.col("tag") == "", prior).otherwise(
        F.zip_with(prior, tag_likelihood, lambda x, y: x * y)
    )
    logits = F.zip_with(
        "evidence",
        metadata_weights,
        lambda score, weight: score + F.log(F.greatest(weight, F.lit(1e-300))),
    )
    return joined.select("*", evaluate_once(posterior=_softmax(logits)))


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return bind_once(
            sum_expr, lambda total: F.transform(values, lambda value: value / total)
        )

    return bind_once(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return bind_once(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda x: F.exp(x - max_logit)),
        )

    return _normalize(bind_once(logits, exponentiate))
