"""Player scores, updated incrementally as new ratings arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.jobs.scoring import Scorer
from touchline.schema import PLAYER_KEY
from touchline.sources.exports import RATING_EXPORT
from touchline.sources.store import Store
from touchline.streaming.common import start, build_upsert_writer


@dataclass(frozen=True)
class RunningScores:
    """Maintains a score per player and position over all ratings, upserting changed scores after each micro-batch.

    The aggregation state holds one sum and one count per fitted attribute, so a query must use the same scorer
    across restarts.
    """

    spark: SparkSession
    folder: str

    def run(
        self, scorer: Scorer, rating_lines: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Score a stream of raw rating lines. See ``common.start`` for ``every``."""
        player_features = scorer.features(RATING_EXPORT.read(rating_lines))
        writer = build_upsert_writer(
            player_features, self._store(), "scores", PLAYER_KEY, finish=scorer.score
        )
        return start(writer, f"{self.folder}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return the scores as of the last committed micro-batch."""
        return self._store().upserted("scores", PLAYER_KEY)

    def _store(self) -> Store:
        return Store(self.spark, f"{self.folder}/scores")
