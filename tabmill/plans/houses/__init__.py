"""Jobs for the house sales dataset."""
