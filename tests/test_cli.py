import re
from pathlib import Path

import pytest
from google.protobuf import descriptor_pb2

from tests.support.compare import assert_rows
from tests.support.tables import ROADS, add_rows
from tests.support.wire import DELIMITED, VARINT, field, encode_varint
from tiletotals.cli import main
from tiletotals.jobs import JOBS
from tiletotals.sources.payload_files import file_name


@pytest.fixture
def run(spark, four_tiles):
    def run_command(name, *options):
        return main([name, "--catalog", four_tiles.folder, *options], spark)

    return run_command


def test_exact_logs_the_report(run, caplog):
    assert run("exact") == 0
    assert "Road length: 1401m" in caplog.text


@pytest.mark.parametrize(
    "options, status",
    [(["--version", "6"], "bad_tile"), (["--layer", "nothing"], "empty")],
)
def test_failed_total_is_an_error(run, caplog, output, options, status):
    assert run("exact", *options) == 1
    assert run("estimate", "--rate", "30", *options) == 1
    assert run("publish", "--output", output, *options) == 1
    assert (
        caplog.text.count(f"status '{status}'") == 3
        and "nothing was published" in caplog.text
    )


def test_estimate_logs_its_seed_report_and_output_catalog(run, caplog):
    assert run("estimate", "--rate", "30", "--output", "some/catalog") == 0
    first_run_logs = list(caplog.messages)
    assert "some/catalog" in caplog.text and "Estimated road length: " in caplog.text

    caplog.clear()
    seed = first_run_logs[0].split()[-1]
    assert (
        run("estimate", "--rate", "30", "--output", "some/catalog", "--seed", seed) == 0
    )
    assert caplog.messages == first_run_logs


@pytest.mark.parametrize("rate", ["0", "-1", "nan", "inf", "some"])
def test_invalid_rate_is_rejected(run, rate):
    with pytest.raises(SystemExit, match="2"):
        run("estimate", "--rate", rate)


def test_republishing_requires_base_version(run, caplog, output):
    assert run("publish", "--output", output) == 0
    assert "Published 1.401 km as version 0" in caplog.text
    assert run("publish", "--output", output) == 1
    assert run("publish", "--output", output, "--base-version", "0") == 0


def test_reads_options_file_and_saves_result(spark, run, tmp_path, output):
    (tmp_path / "run.options").write_text(
        f"--versions\n3\n5\n--store={tmp_path}/store\n"
    )
    assert run("merge-tile-lengths", f"@{tmp_path}/run.options", "--save", output) == 0
    expected = [("t1", "d", 50.0, 5), ("t3", "c", 0.0, 5), ("t4", "d", 50.0, 5)]
    assert_rows(spark.read.parquet(output), expected)


def test_stream_prints_result_table(run, output, capsys):
    assert (
        run("stream-version-totals", "--store", output, "--files-per-batch", "1") == 0
    )
    assert "1400.5" in capsys.readouterr().out


def test_every_job_has_help(capsys):
    for arguments in [[], *([job.__name__.replace("_", "-")] for job in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            main([*arguments, "--help"])
        assert "catalog" in capsys.readouterr().out


@pytest.fixture
def run_on_files(spark, tmp_path, output):
    """Return a CLI runner for a file store with a custom message type. Only version 4 is valid."""
    descriptor_set = descriptor_pb2.FileDescriptorSet()
    proto_file = descriptor_set.file.add(name="net.proto", syntax="proto3")
    proto_file.message_type.add(name="Pipe").field.add(
        name="metres", number=2, type="TYPE_INT32"
    )
    net_message = proto_file.message_type.add(name="Net")
    net_message.field.add(
        name="pipes", number=7, type_name="Pipe", label="LABEL_REPEATED"
    )
    (tmp_path / "net.pb").write_bytes(descriptor_set.SerializeToString())
    encoded_pipe = field(7, DELIMITED, field(2, VARINT, encode_varint(700)))
    # The last payload is deliberately truncated.
    for handle, payload in {
        "two": encoded_pipe * 2,
        "none": b"",
        "cut": encoded_pipe[:-1],
    }.items():
        path = Path(tmp_path, "store", file_name(handle))
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(payload)
    entries = [(4, "two"), (4, "none"), (5, "two"), (5, "absent"), (6, "cut")]
    add_rows(
        tmp_path,
        "tile_manifest",
        [(ROADS, version, tile_id, tile_id) for version, tile_id in entries],
    )
    common_args = f"--catalog {tmp_path} --store {tmp_path}/store --descriptor-set {tmp_path}/net.pb"
    common_args += " --message Net --list-field pipes --length-field metres"

    def run_command(name, *options):
        job_args = {"exact": [], "publish": ["--output", output]}.get(
            name, ["--rate", "1e4", "--seed", "1"]
        )
        return main([name, *common_args.split(), *job_args, *options], spark)

    return run_command


@pytest.mark.parametrize(
    "name, report",
    [
        ("estimate", r"Estimated road length: 1[34]\d\dm"),
        ("estimate-from-files", r"Estimated road length: 1[34]\d\dm"),
        ("exact", "Road length: 1400m"),
        ("publish", "Published 1.400 km as version 0"),
    ],
)
def test_main_jobs_on_a_file_store(run_on_files, caplog, tmp_path, name, report):
    expected_errors = {
        "--version=5": "status 'bad_tile'",
        "--version=6": "status 'bad_tile'",
        "--version=7": "status 'empty'",
        f"--store={tmp_path}/nowhere": "no payload store",
        "--length-field=miles": "no number Net.pipes[].miles",
    }
    for option, error_message in expected_errors.items():
        assert run_on_files(name, option) == 1 and error_message in caplog.messages[-1]
    assert run_on_files(name) == 0 and re.match(report, caplog.messages[-1])
