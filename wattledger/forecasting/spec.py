"""The load model's terms and priors."""

from dataclasses import dataclass

from wattledger.functions.clock import DAY

WEEK = 7 * DAY


@dataclass(frozen=True)
class Seasonality:
    """A Fourier seasonality of ``period`` seconds, with a sine and a cosine for each of its ``harmonics``.

    It requires at least ``min_dates`` training dates. See :class:`ModelSpec` for ``damping``.
    """

    name: str
    period: int
    harmonics: tuple[int, ...]
    damping: float = 0.0
    min_dates: int = 0


YEARLY = Seasonality("yearly", round(365.25 * DAY), tuple(range(1, 11)), min_dates=365)
# Weekly harmonics between the daily ones let weekends and weekdays have different load profiles.
WEEKLY = Seasonality(
    "weekly", WEEK, tuple(k for k in range(1, 18) if k % 7), damping=5e-3
)
DAILY = Seasonality("daily", DAY, tuple(range(1, 9)))


@dataclass(frozen=True)
class ModelSpec:
    """Load model hyperparameters. Apart from yearly seasonality, all buildings get the same terms.

    The trend has ``bends`` changepoints, evenly spaced over the first ``bend_range`` of the history.

    Prior scales apply to energy scaled by its maximum absolute value, time scaled by the length of
    the history, and standardized temperature. Slope changes have a Laplace prior, which keeps most
    of them at zero; all other priors are normal.

    These priors are too weak to constrain a term where there is no data, so terms also get an L2
    penalty: a multiple of each squared coefficient is added to the mean squared error. For slopes
    per day, the weight is ``slope_damping``. For Fourier terms, it is their seasonality's
    ``damping`` plus ``roughness`` times the fourth power of their frequency in cycles per day. The
    penalty has little effect on terms that are well supported by the data.

    ``shard_points`` is the approximate maximum number of distinct reading timestamps that a Python
    worker holds at once. It does not affect results.
    """

    seasons: tuple[Seasonality, ...] = (YEARLY, WEEKLY, DAILY)
    bends: int = 25
    bend_range: float = 0.8
    bend_prior: float = 0.05
    wave_prior: float = 10.0
    temperature_prior: float = 10.0
    trend_prior: float = 5.0
    noise_prior: float = 0.5
    slope_damping: float = 0.005
    roughness: float = 2e-5
    max_iterations: int = 500
    shard_points: int = 60_000

    def waves(self, num_training_dates: int) -> list[tuple[Seasonality, int]]:
        """Return the (seasonality, harmonic) pairs enabled for the given number of training dates."""
        enabled = [
            season for season in self.seasons if num_training_dates >= season.min_dates
        ]
        return [
            (season, harmonic) for season in enabled for harmonic in season.harmonics
        ]


DEFAULT_SPEC = ModelSpec()
SEASON_NAMES = ("yearly", "weekly", "daily")
HORIZON_HOURS = 48
PREDICTION_INTERVAL_COVERAGE = 0.8
