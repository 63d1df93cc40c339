import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations, product

import pyarrow as pa
import pytest

from tests.support import create_df, make_pick_rows, collect_sorted
from touchline.operators.cooccurrence import MAX_CELLS, count_cooccurrences
from touchline.operators.similarity import similar_squads
from touchline.schemas import PLAYER_ALLOCATION

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), Fraction(1, 2), Fraction(1)], ids=str
)
def test_find_similar_squads_matches_brute_force_across_squad_sizes(spark, threshold):
    rng, squads = random.Random(7), []
    for size in (3, 11, 13, 15, 15, 15, 18, 24, 60, 300):
        base_squad = rng.sample(range(1, 400), size)
        for _ in range(15):
            retained_players = rng.sample(base_squad, size - rng.randint(0, size // 5))
            squads.append(
                {
                    *retained_players,
                    *rng.sample(range(1, 400), rng.randint(0, size // 5)),
                }
            )
    squads += [squads[50]] * 4
    picks = [
        p
        for m, players in enumerate(squads)
        for p in make_pick_rows(m, 2, [0, *players, *players])
    ]
    stale_picks = make_pick_rows(900, 1, squads[50])

    result_df = similar_squads(
        create_df(spark, PLAYER_ALLOCATION, picks + stale_picks), threshold
    )
    expected = [
        (a, b, len(squad_a & squad_b), len(squad_a & squad_b) / len(squad_a | squad_b))
        for (a, squad_a), (b, squad_b) in combinations(enumerate(squads), 2)
        if min(len(squad_a), len(squad_b)) >= 11
        and len(squad_a & squad_b) >= threshold * len(squad_a | squad_b)
    ]
    assert len(expected) >= 10
    assert collect_sorted(result_df) == expected


@pytest.mark.parametrize("max_cells", [MAX_CELLS, 50])
def test_count_cooccurrences_matches_brute_force(spark, max_cells):
    rng = random.Random(2)
    ids = [-(2**63), 0, 2**53, 2**53 + 1, *range(1, 20)]
    arrays = {
        column: [rng.sample(ids, rng.randint(0, 9)) for _ in range(80)]
        for column in "xy"
    }
    input_df = spark.createDataFrame(pa.table(arrays))
    for right_col in "xy":
        pairs = chain.from_iterable(map(product, arrays["x"], arrays[right_col]))
        expected = Counter((a, b) for a, b in pairs if right_col == "y" or a <= b)
        result_df = count_cooccurrences(input_df, "x", right_col, max_cells)
        assert collect_sorted(result_df) == sorted(
            (*pair, count) for pair, count in expected.items()
        )
