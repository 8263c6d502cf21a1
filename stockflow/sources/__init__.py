"""Readers of landed catalogue pages (raw API responses stored one row per page).

Parsing happens on executors with narrow ``from_json`` schemas: counts are declared as
text, because channels send them as numbers or as text, and are parsed afterwards.
"""
