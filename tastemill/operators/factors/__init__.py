"""Latent-factor models.

`training` fits factor vectors to ratings: `learners` defines the objectives and `alternation` runs the distributed
optimization. `search` retrieves each user's top items from the vectors.
"""
