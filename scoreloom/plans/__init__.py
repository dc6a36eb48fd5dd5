"""Definition and execution of flows, which are lists of steps declared in JSON."""
