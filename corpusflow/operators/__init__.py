"""DataFrame-to-DataFrame transformations.

``ranking``, ``joins``, ``sizing``, ``paging``, ``graphs``, ``keywords`` and ``neighbours`` are
general-purpose building blocks that handle heavily skewed keys. The other modules apply them to
articles, web pages, the company registry and market data.
"""
