"""Property-based tests comparing Spark results with pure Python reference implementations."""

from __future__ import annotations

import itertools
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from kerbline.operators.live import live_snapshot
from kerbline.operators.motion import kinematics
from kerbline.operators.readings import dedupe_into_tracks
from kerbline.schemas import LANDED_READING, MESSAGE, READING
from kerbline.sources.messages import parse_messages
from tests.support import add_ingest_metadata, at, create_df, reading, values

# Each example runs a Spark job, so use a few examples with many rows each and disable shrinking.
few_large_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

junk_text = st.text("019.-+e ３\n", max_size=12)
integer_text = st.one_of(
    *[st.from_regex(r"-?[0-9]{1,9}", fullmatch=True) for _ in range(9)], junk_text
)
seconds_text = st.from_regex(r"[0-9]{1,11}(\.[0-9]{0,12})?", fullmatch=True) | junk_text
name = st.text(max_size=4)
payloads = st.tuples(
    seconds_text, name, name, integer_text, integer_text, integer_text, integer_text
).map(",".join) | st.text("1,A")
reports = st.builds(
    reading,
    st.sampled_from(["A", "B", "C", None]),
    st.integers(-40, 40).map(lambda n: n * abs(n) / 2),
    st.integers(-5, 500) | st.none(),
)


def is_ascii_digits(text: str, max_length: int) -> bool:
    return text.isascii() and text.isdigit() and len(text) <= max_length


def plainly_parsed(payload: str) -> tuple:
    time, road, plate, *int_fields = (payload.split(",") + [""] * 7)[:7]
    seconds, dot, fraction = time.partition(".")
    is_valid = (
        is_ascii_digits(seconds, 10)
        and (not dot or is_ascii_digits(fraction, len(fraction)))
        and road
        and plate
    )
    if not is_valid or not all(
        is_ascii_digits(text.removeprefix("-"), 9) for text in int_fields
    ):
        return (None,) * 7
    return (
        plate,
        int(Decimal(time).scaleb(6).quantize(1, ROUND_HALF_UP)),
        road,
        *map(int, int_fields),
    )


@few_large_examples
@given(texts=st.lists(payloads, min_size=40, max_size=60))
def test_any_payload_is_parsed_or_rejected(spark, texts):
    messages_df = create_df(
        spark,
        [
            {"seq": seq, "kind": "message", "payload": text}
            for seq, text in enumerate(texts)
        ],
        MESSAGE,
    )
    assert [
        row[1:] for row in values(parse_messages(messages_df), "seq", *READING.names)
    ] == list(map(plainly_parsed, texts))


@few_large_examples
@given(
    rows=st.lists(reports, min_size=60, max_size=120),
    rng=st.randoms(use_true_random=True),
    parts=st.integers(1, 9),
)
def test_speeds_are_invariant_to_order_duplicates_and_partitioning(
    spark, rows, rng, parts
):
    positions = {
        (row["car_plate"], row["time_us"]): row["car_length"]
        for row in rows
        if row["car_plate"]
    }
    speeds = dict.fromkeys(positions)
    for prev_key, curr_key in itertools.pairwise(sorted(positions)):
        if prev_key[0] == curr_key[0] and None not in (
            positions[prev_key],
            positions[curr_key],
        ):
            speeds[curr_key] = (positions[curr_key] - positions[prev_key]) / (
                (curr_key[1] - prev_key[1]) / 1e6 + 0.1
            )
    expected = [(*key, speeds[key]) for key in sorted(speeds)]
    expected_live = {row[0]: row for row in expected if at(-60) < row[1] <= at(0)}

    landed_df = create_df(
        spark, rng.sample(add_ingest_metadata(rows) * 2, 2 * len(rows)), LANDED_READING
    ).repartition(parts)
    assert (
        values(
            kinematics(dedupe_into_tracks(landed_df)), "car_plate", "time_us", "speed"
        )
        == expected
    )
    assert values(
        live_snapshot(landed_df, at(0)), "car_plate", "time_us", "speed"
    ) == list(expected_live.values())
