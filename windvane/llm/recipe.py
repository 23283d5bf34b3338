"""Training run configuration shared by the built-in jobs and the pipeline."""

from pyspark.sql.functions import coalesce, col, lit, when

from windvane.llm.mixing import Level, Mixture
from windvane.llm.tokenizing import Encoder

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 0

# A document's size in a shard is its text size plus RECORD_OVERHEAD bytes for its id and length.
SHARDS, RECORD_OVERHEAD = 40, 16

# The classifiers predict 1 for scores at or above this threshold.
SCORE_THRESHOLD = 0.3

# Sources in each curated domain. All other sources map to the web domain.
DOMAIN_SOURCES = {
    "news": ("src10", "src11", "src12", "src13", "src14"),
    "books": ("src15", "src16", "src17"),
    "science": ("src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 45, "news": 20, "books": 20, "science": 15}
LANGUAGE_WEIGHTS = {"en": 50, "de": 17, "fr": 17, "es": 15}
OTHER_LANGUAGE_WEIGHT = 1


def load_encoder(directory: str | None = None) -> Encoder:
    """Load the run's tokenizer from ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return Encoder.from_file(TOKENIZER_FILE, directory)


def build_mixture() -> Mixture:
    """Build a mixture with a corpus-sized budget, up to three epochs and equal source weights."""
    curated = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    levels = (
        Level("domain", DOMAIN_WEIGHTS, value=coalesce(*curated, lit("web"))),
        Level("lang", LANGUAGE_WEIGHTS, default=OTHER_LANGUAGE_WEIGHT),
        Level("source"),
    )
    return Mixture(levels, max_epochs=3)
