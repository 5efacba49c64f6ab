"""Reusable DataFrame transformations: cleaning rules and operators that stay parallel under data skew."""
