"""Solvers and decompositions. Only scalars and width-by-width factors are collected to the driver."""
