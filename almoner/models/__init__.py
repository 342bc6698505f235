"""Machine learning estimators and model evaluation.

Every estimator is a Spark ML ``Estimator`` that reads ``features`` and ``label``. The fitted model adds
a ``prediction`` column and, for probabilistic classifiers, a ``probabilities`` array column.
"""
