"""Analytical reports over the star schema.

Revenue is the sum of ``total_amount``, which is before discount; pass ``star.after_discount()`` for
net figures. Order counts refer to order lines. A report excludes a fact row only if its foreign key
has no match in a dimension used by that report.
"""
