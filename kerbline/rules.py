"""Traffic rule thresholds. Distances are in cells and durations are in seconds."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from fractions import Fraction

# Inactivity timeout after which a vehicle is no longer live and its trip ends.
LIVE_WINDOW_S = 60
# Added to the time delta between readings so that bursts of readings do not produce extreme speeds.
SMOOTHING_S = 0.1
# Minimum time a vehicle must remain in one cell to count as a standstill.
STANDSTILL_S = 10
# Number of entries in the ranking of the most-travelled vehicles.
RANKING_SIZE = 100


@dataclass(frozen=True)
class CollisionRule:
    """A vehicle is at risk if the following vehicle would reach its cell within ``horizon_s``.

    If ``reverse`` is set, it is also at risk whenever the following vehicle has a negative speed. The defaults
    match the published lists, and in practice flag only equal positions and reversing followers.
    """

    horizon_s: float = 0.000002
    reverse: bool = True


TWO_SECOND_RULE = CollisionRule(horizon_s=2.0, reverse=False)


@dataclass(frozen=True)
class BanRule:
    """A vehicle is banned while it has at least ``min_episodes`` speeding episodes in the last ``window_s``."""

    window_s: float = 10
    min_episodes: int = 10


@dataclass(frozen=True)
class DangerRule:
    """Driving is dangerous when the sum of risk points over the last ``frame_s`` reaches ``threshold``.

    The window frame ends ``settle_s`` before the current reading. Live scoring ignores readings older than
    ``lookback_s``. The published list assigns points for staying in lane; set ``real_lane_changes`` to assign
    them for changing lanes instead.
    """

    safe_speed: float = 100
    safe_acceleration: float = 100
    lookback_s: float = 10_000
    frame_s: float = 100
    settle_s: float = 1
    threshold: int = 6
    real_lane_changes: bool = False


WEAVING_RULE = DangerRule(real_lane_changes=True)


@dataclass(frozen=True)
class Rules:
    """Complete rule configuration for refreshing the published results."""

    live_s: float = LIVE_WINDOW_S
    collision: CollisionRule = CollisionRule()
    ban: BanRule = BanRule()
    danger: DangerRule = DangerRule()

    def reaching_further(self, extra_us: int) -> Rules:
        """Return a copy with each window ending at the as-of time extended by ``extra_us`` (shortened if negative).

        Evaluating the copy at ``t + extra_us`` gives the same window starts as evaluating the original at ``t``.
        """

        def extend_window(seconds: float) -> Fraction:
            return Fraction(seconds) + Fraction(extra_us, 1_000_000)

        return replace(
            self,
            live_s=extend_window(self.live_s),
            ban=replace(self.ban, window_s=extend_window(self.ban.window_s)),
            danger=replace(
                self.danger, lookback_s=extend_window(self.danger.lookback_s)
            ),
        )

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Build rules from JSON overrides of the defaults, for example ``{"ban": {"window_s": 60}}``."""
        rule_classes = {
            "collision": CollisionRule,
            "ban": BanRule,
            "danger": DangerRule,
        }
        overrides = dict(json.loads(text))
        return cls(
            **{
                name: rule_classes[name](**value) if name in rule_classes else value
                for name, value in overrides.items()
            }
        )
