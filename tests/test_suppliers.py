"""Re-delivery de-duplication keeps the first load (ties to the lowest key)."""

from __future__ import annotations

import datetime as dt

from lodgetext.operators import suppliers

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)
T1 = dt.datetime(2024, 1, 1, 11, 0, 0)


def test_dedupe_first_load_and_ties(spark):
    # Made-up deliveries: a tie on load time, a null hotel code and a negative key.
    rows = [
        (5, 1, 100, "H1", "DOBLE", T0, T1),
        (3, 1, 100, "H1", "DOBLE", T0, T1),
        (9, 1, 100, "H1", "DOBLE", T0, T0),
        (-7, 2, 100, None, "SUITE", T0, T1),
        (8, 2, 100, None, "SUITE", T0, T1),
        (4, 3, 101, "H2", "suite", T1, dt.datetime(1969, 12, 31, 23, 0, 0)),
    ]
    schema = ("offer_id long, id long, id_agencia int, hotel_code string, nombre string, "
              "source_time timestamp, loaded_at timestamp")
    got = {r["id"]: (r["offer_id"], r["loaded_at"], r["copies"])
           for r in suppliers.dedupe_offers(spark.createDataFrame(rows, schema)).collect()}
    assert got[1] == (9, T0, 3)
    assert got[2] == (-7, T1, 2)
    assert got[3] == (4, dt.datetime(1969, 12, 31, 23, 0, 0), 1)
