"""tallyline"""
