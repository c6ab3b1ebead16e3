"""Test harness for a small synthetic observatory with an archive, logbook and run output."""

import uuid
from pathlib import Path

from starstreak import schemas
from starstreak.cli import parse_arguments, run_command
from starstreak.plans.reduction import Reduction
from starstreak.sinks.run_output import RunOutput
from starstreak.sources.tables import Tables
from tests.support import builders as build
from tests.support.brute_force import Exposure
from tests.support.compare import assert_same_rows, collect_tuples

WIDE_CAMERA_OPTIONS = """
    --box-radius 12 --sky-inner 14 --sky-outer 22 --trace-half-width 10 --pixel-mm 0.024
    --aperture-half-width 7 --d-min 200 --d-max 799 --layout glob --select run*/*/*.fits
    --keyword exptime=EXPOSURE gain=EGAIN airmass=SECZ disperser=GRATING""".split()

FILES = {
    "007/a.fits": build.exposure(build.make_scene(400), AIRMASS=1.0),
    "007/b.fits": build.exposure(build.make_scene(200), AIRMASS=2.0),
    "007/alias.fits": build.exposure(),
    "007/cut.fits": build.exposure()[:4000],
    "n 2/a.fits": build.exposure(build.make_scene(300)),
    "n 2/flagged.fits": build.exposure(),
    "n 2/narrow.fits": build.exposure(build.make_scene(size=(20, 21))),
    "n 2/unlogged.fits": build.exposure(),
    "n3/only.fits": build.exposure(**{"DATE-OBS": build.NOON.isoformat()}),
}
LOGBOOK = """\
file,target,xpos,ypos,skip
a.fits,vega,9,10,
b.fits,Vega,9,10,no
alias.fits,alpha lyr,9,10,
cut.fits,Vega,9,10,
flagged.fits,Vega,9,10,yes
narrow.fits,Vega,9,10,
only.fits,Vega,9,10,
"""
STATUSES = dict.fromkeys(FILES, "ok") | {
    "007/alias.fits": "remote_error",
    "007/cut.fits": "value_error",
    "n 2/flagged.fits": "flagged",
    "n 2/unlogged.fits": "not_in_logbook",
}
EARLY = ["007/a.fits", "007/cut.fits", "n 2/flagged.fits"]
LATE = [path for path in FILES if path not in EARLY]
RUN_NUMBERS = dict.fromkeys(EARLY, 1) | dict.fromkeys(LATE, 2)


def expected_spectra(statuses: dict[str, str]) -> list[dict]:
    ok_paths = [path for path, status in statuses.items() if status == "ok"]
    exposures = [
        Exposure(
            path, path.split("/")[0], FILES[path], "attempted", "Vega", "Vega", 9, 10
        )
        for path in ok_paths
    ]
    return [row for exposure in exposures for row in exposure.spectrum([build.GRATING])]


class Observatory:
    def __init__(self, spark, home: Path):
        self.spark = spark
        self.home = home
        self.out = home / "out"
        self.output = RunOutput(spark, str(self.out))
        self.archive = self.deliver([])
        (home / "logbook.csv").write_text(LOGBOOK)
        self.add_table("targets", schemas.TARGETS, [build.STAR])
        self.add_table("dispersers", schemas.DISPERSERS, [build.GRATING])

    def add_table(self, name: str, schema: str, rows: list[dict]) -> None:
        build.write_table(self.home / f"{name}.parquet", schema, rows)

    def deliver(self, paths) -> str:
        return build.write_files(
            self.home / "archive", {path: FILES[path] for path in paths}
        )

    def reduction(self) -> Reduction:
        tables = Tables(self.spark, str(self.home))
        return Reduction.from_csv(
            str(self.home / "logbook.csv"), tables, {"file": "tag"}
        )

    def run(self, command: str, *options: str) -> None:
        arguments = [command, "--archive", self.archive, "--tables", str(self.home)]
        arguments += [
            "--logbook",
            str(self.home / "logbook.csv"),
            "--column",
            "file",
            "tag",
        ]
        run_command(
            self.spark,
            parse_arguments([*arguments, "--output", str(self.out), *options]),
        )

    def stored_files(self, night: str = "*") -> set[Path]:
        release_dir = Path(self.output.current().folder.removeprefix("file:"))
        return set(release_dir.glob(f"exposures/night={night}/*.parquet"))

    def assert_saved(self, statuses: dict[str, str]) -> None:
        assert collect_tuples(self.output.outcomes(), "path", "status") == sorted(
            statuses.items()
        )
        assert_same_rows(self.output.spectra(), expected_spectra(statuses))


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a stream crashing after writing its last batch but before committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def hadoop_only_uri(spark, folder: Path | str) -> str:
    """Mount a local folder in ViewFs and return a URI that Hadoop can open but Arrow can't."""
    mount = uuid.uuid4().hex
    config_key = f"fs.viewfs.mounttable.{mount}.link./data"
    spark._jsc.hadoopConfiguration().set(config_key, Path(folder).as_uri())
    return f"viewfs://{mount}/data"
