"""Jobs for the wide, sparse bank customer table."""
