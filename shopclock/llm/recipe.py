"""Production settings shared by the corpus jobs and the pipeline. Edit them to fit your corpus."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from shopclock.llm.columns import in_fold
from shopclock.llm.mixing import MixtureLevel, Mixture

TOKENIZER = "word_bpe_49k.json"

# Documents have a source but no domain. Unlisted sources are treated as general web text.
SOURCES_BY_DOMAIN = {
    "curated": ["src1", "src2", "src3", "src4"],
    "community": ["src5", "src6", "src7", "src8", "src9"],
}
DEFAULT_DOMAIN = "web"

DOMAIN_WEIGHTS = {"web": 0.5, "curated": 0.3, "community": 0.2}
LANGUAGE_WEIGHTS = {"en": 3.0}
OTHER_LANGUAGE_WEIGHT = 1.0


def is_holdout_label() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout fold, whose quality labels are never used for training."""
    return in_fold(0, folds=5)


def source_to_domain() -> Column:
    domain_cases = [
        when(col("source").isin(sources), domain)
        for domain, sources in SOURCES_BY_DOMAIN.items()
    ]
    return coalesce(*domain_cases, lit(DEFAULT_DOMAIN))


def training_mixture(corpus_multiple: float, max_epochs: int) -> Mixture:
    """Build the training mixture: weighted by domain, then by language, then uniform across sources."""
    levels = [
        MixtureLevel(source_to_domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return Mixture(levels, corpus_multiple=corpus_multiple, max_epochs=max_epochs)
