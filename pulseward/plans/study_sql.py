"""DuckDB SQL equivalent of the training table in `pulseward.plans.study`."""

from pulseward.plans.common_sql import DEDUPLICATED_ROWS
from pulseward.schemas import STUDY_MEASURES

PREPARED_ROWS = f"""
WITH {DEDUPLICATED_ROWS}
SELECT row_no, {", ".join(STUDY_MEASURES)}, gender_male, respiratory_rate FROM kept
WHERE isfinite(respiratory_rate) AND {" AND ".join(f"isfinite({name}::DOUBLE)" for name in STUDY_MEASURES)}
"""
