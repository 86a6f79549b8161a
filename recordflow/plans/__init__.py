"""Jobs for the school records feeds, each a composition of the operators."""
