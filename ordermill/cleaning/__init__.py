"""Cleaning rules for each feed, with rejections cascading from parent to child tables."""
