"""Settings for the feature and training jobs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from tabwright.learning.learners import BoostedTrees
from tabwright.operators import clustering, svd

# Titles, publishers and developers are each grouped into this many clusters.
CLUSTERS = 10

# The two boosted learners. Both keep their best round; only the first samples rows and features.
LEARNERS = ("sampled", "best_round")

# The settings that a saved feature table depends on.
FEATURE_SETTINGS = (
    "seed",
    "train_fraction",
    "max_terms",
    "title_dimensions",
    "company_dimensions",
    "svd_passes",
    "cluster_passes",
)


@dataclass(frozen=True)
class Settings:
    """Job settings that can be overridden per run.

    Each tree level requires a full pass over the data, so the defaults use a high learning rate
    with early stopping. For slightly better accuracy, lower ``rate`` and raise ``patience``.
    """

    learner: str = "sampled"
    folds: int = 5
    seed: int = 42
    rounds: int = 1000
    patience: int = 5
    rate: float = 0.5
    depth: int = 4
    leaf_rows: int = 20
    bins: int = 32
    row_share: float = 0.7
    feature_share: float = 0.8
    ranked_lines: int = 3000
    reuse_checkpoint: bool = True
    train_fraction: float = 1.0
    max_terms: int = 60_000
    title_dimensions: int = 200
    company_dimensions: int = 400
    svd_passes: int = svd.MAX_PASSES
    cluster_passes: int = clustering.MAX_ITERATIONS

    def __post_init__(self) -> None:
        if self.learner not in LEARNERS:
            raise ValueError(
                f"Unknown learner {self.learner!r}; use one of {LEARNERS}."
            )

    def overridden(self, overrides: Iterable[str]) -> Settings:
        """Return a copy with overrides such as ``folds=7`` or ``reuse_checkpoint=false`` applied."""
        current, updates = asdict(self), {}
        for override in overrides:
            name, _, raw_value = override.partition("=")
            if name not in current:
                raise ValueError(
                    f"Unknown setting {name!r}; use one of {list(current)}."
                )
            value_type = type(current[name])
            updates[name] = (
                _parse_bool(raw_value) if value_type is bool else value_type(raw_value)
            )
        return replace(self, **updates)

    @property
    def fold_numbers(self) -> range:
        return range(1, self.folds + 1)

    def boosted_trees(self) -> BoostedTrees:
        """Build the learner configured by these settings."""
        tree_params = {
            "max_depth": self.depth,
            "leaf_rows": self.leaf_rows,
            "bins": self.bins,
        }
        learner = BoostedTrees(
            self.rounds, self.patience, self.rate, seed=self.seed, **tree_params
        )
        if self.learner == "sampled":
            return replace(
                learner, row_share=self.row_share, feature_share=self.feature_share
            )
        return learner

    def of_features(self) -> dict:
        """Return the values of ``FEATURE_SETTINGS``, keyed by name."""
        return {name: getattr(self, name) for name in FEATURE_SETTINGS}


DEFAULTS = Settings()


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"Expected true or false, not {text!r}.")
    return text.lower() == "true"
