"""Sales analytics on silver tables: trends, baskets, product affinity, client lifecycle and value.

``purchases`` is the silver purchases table; ``sales`` adds the client's country and sign-up date.
"""
