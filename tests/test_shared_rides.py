import datetime as dt
import random

from cabflow.operators.shared_rides import shared_ride_potential

START = dt.datetime(2024, 1, 31, 22, 0)


def most_pairs(times, gap=300):
    """The largest number of disjoint pairs, by trying every partner of the first trip."""
    if len(times) < 2:
        return 0
    rest = times[1:]
    paired = [1 + most_pairs(rest[:i] + rest[i + 1 :], gap) for i, t in enumerate(rest) if abs(t - times[0]) <= gap]
    return max([most_pairs(rest, gap), *paired])


def potential(spark, trips):
    schema = "trip_key string, pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp"
    rows = [(k, a, b, START + dt.timedelta(seconds=s)) for k, a, b, s in trips]
    return {tuple(r)[:2]: tuple(r)[2:] for r in shared_ride_potential(spark.createDataFrame(rows, schema)).collect()}


def test_equals_all_pairings(spark):
    rng, trips = random.Random(3), []
    for route in range(40):
        span = rng.choice([600, 3000, 4 * 3600, 80 * 3600])
        for i in range(rng.randrange(1, 9)):
            trips.append((f"{route}-{i}", route, route % 3, rng.randrange(span)))
    want = {}
    for route in range(40):
        times = [t[3] for t in trips if t[1] == route]
        sharing = sum(any(i != j and abs(a - b) <= 300 for j, b in enumerate(times)) for i, a in enumerate(times))
        want[route, route % 3] = (len(times), sharing, most_pairs(times))
    assert potential(spark, trips) == want


def test_chains_over_midnight_and_whole_days(spark):
    # A trip every 300 seconds for three days is one chain; at 301 seconds no trip can share.
    close = [(f"a{i}", 1, 2, 300 * i) for i in range(865)]
    apart = [(f"b{i}", 2, 1, 301 * i) for i in range(865)]
    assert potential(spark, close + apart) == {(1, 2): (865, 865, 432), (2, 1): (865, 0, 0)}


def test_repeated_keys_and_unknown_zones(spark):
    trips = [("a", 1, 1, 0), ("a", 1, 1, 0), ("b", 1, 1, 0), ("c", None, 1, 0), ("d", 1, None, 0)]
    assert potential(spark, trips) == {(1, 1): (2, 2, 1)}
    assert potential(spark, trips[:2]) == {(1, 1): (1, 0, 0)}
    assert potential(spark, trips[3:]) == {}
