"""Vectorisers, classifiers and word embeddings.

Estimators are frozen dataclasses of hyperparameters whose `fit` method returns a model. Classifiers
take documents: rows with a unique `mail_id`, a `text` and, for training, a `label` of spam or ham.
Model state that scales with the vocabulary is stored in tables.
"""
