"""Linking requests and portal orders to specimens, and reviewing the links."""
