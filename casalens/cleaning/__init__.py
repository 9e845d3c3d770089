"""Cleaning pipeline for raw listings: ordered rules and an audit of the rows each rule removes."""
