"""The stored corpus judged by saved classifiers, compared with plain counts."""

import datetime
import re
from streamlearn.operators.bayes import  nb_predict
from streamlearn.plans import feed
from streamlearn.plans.corpus import Corpus


def test_runs_beside_each_other_agree(spark, small):
    rows = feed.stream_restart_equivalence(spark, small).collect()
    assert rows and all(r[name] == r[f"{name}_restarted"] is not None for r in rows for name in ("nb", "sgd", "pa", "n"))
    rows = feed.sweep_member_parity(spark, small).collect()
    assert rows and all((r.nb, r.sgd, r.pa) == (r.nb_alpha_1, r.sgd_l2, r.pa_c_1) for r in rows)
