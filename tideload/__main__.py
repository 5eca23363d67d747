from tideload.cli import main

main()
