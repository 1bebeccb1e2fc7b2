from __future__ import annotations

from dataclasses import replace

import pytest

from starkeep import text
from starkeep.retail import CUSTOMERS, SALES


@pytest.mark.parametrize(
    ("spec", "mistake", "message"),
    [
        (CUSTOMERS, {"business_key": {}}, "business key"),
        (
            CUSTOMERS,
            {"attributes": (text("city", tracked=False),)},
            "tracked attribute",
        ),
        (CUSTOMERS, {"attributes": (text("customer_id"),)}, "twice"),
        (CUSTOMERS, {"surrogate_key": None}, "surrogate key"),
        (SALES, {"priced_by": "store"}, "no price"),
    ],
)
def test_invalid_spec_raises_on_construction(spec, mistake, message):
    with pytest.raises(ValueError, match=message):
        replace(spec, **mistake)
