"""Implicit-feedback matrix factorization: training, scoring and recommendation.

Every user and product has a latent factor vector, and ``s`` is the dot product for a user-product
pair. Training minimises the sum of ``(1 + score / 5) * (1 - s)^2`` over reviewed pairs and ``s^2``
over all other pairs, plus ``regularisation * review count * squared L2 norm`` for every vector.

A single solver, ``blocks``, handles training, resuming, retraining and fold-in at any scale. It is
initialised from a hash of the seed and each user's key, so the model is independent of partitioning
and cluster configuration.
"""
